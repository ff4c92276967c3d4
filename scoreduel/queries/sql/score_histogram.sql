WITH ranges AS (
    SELECT is_delinquent, if(min(fico_score) = max(fico_score), 0.5, 0) AS margin,
           min(fico_score) - margin AS low, max(fico_score) + margin AS high
    FROM cohort GROUP BY is_delinquent
)
SELECT is_delinquent, bin_no, low + (high - low) * bin_no / 40 AS bin_low,
       low + (high - low) * (bin_no + 1) / 40 AS bin_high,
       (SELECT count(*) FROM cohort c
        WHERE c.is_delinquent = bins.is_delinquent AND (fico_score - low) * 40 >= (high - low) * bin_no
          AND ((fico_score - low) * 40 < (high - low) * (bin_no + 1) OR bin_no = 39)) AS loan_count
FROM (SELECT *, unnest(range(40)) AS bin_no FROM ranges) bins
