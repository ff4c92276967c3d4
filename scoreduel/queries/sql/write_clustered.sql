SELECT acquisition_quarter, count(*) AS loan_count,
       count(*) FILTER (fico_score BETWEEN 620 AND 679) AS lookup_count,
       coalesce(sum(original_upb) FILTER (fico_score BETWEEN 620 AND 679), 0) AS lookup_upb
FROM valid_loans GROUP BY acquisition_quarter
