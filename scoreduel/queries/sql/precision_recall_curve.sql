SELECT score_name, score AS cutoff,
       CAST(bad_upto AS BIGINT) AS true_positives, CAST(good_upto AS BIGINT) AS false_positives,
       CAST(all_bad - bad_upto AS BIGINT) AS false_negatives,
       CAST(all_good - good_upto AS BIGINT) AS true_negatives,
       bad_upto / (bad_upto + good_upto) AS precision_rate, bad_upto / nullif(all_bad, 0) AS recall_rate
FROM cutoff_counts
