SELECT score_name, abs(bad_upto / all_bad - good_upto / all_good) AS ks, score AS cutoff,
       bad_upto / all_bad AS delinquent_share, good_upto / all_good AS current_share
FROM cutoff_counts WHERE all_bad > 0 AND all_good > 0
QUALIFY row_number() OVER (
    PARTITION BY score_name ORDER BY abs(bad_upto * all_good - good_upto * all_bad) DESC, score) = 1
