SELECT lookup_name, acquisition_quarter, count(*) AS loan_count, coalesce(sum(original_upb), 0) AS upb_total,
       avg(score_difference) AS avg_score_diff
FROM (
    SELECT *, unnest([
        'quarter',
        CASE WHEN fico_score BETWEEN 620 AND 679 THEN 'fico' END,
        CASE WHEN vs4_trimerge BETWEEN 620 AND 679 THEN 'vs4' END,
        CASE WHEN fico_score BETWEEN 620 AND 679 AND vs4_trimerge BETWEEN 620 AND 679 THEN 'fico_vs4' END,
        CASE WHEN abs(score_difference) > 50 THEN 'difference' END,
        CASE WHEN loan_purpose = 'C' THEN 'purpose' END,
        CASE WHEN original_ltv > 80 THEN 'ltv' END,
        CASE WHEN original_dti > 43 THEN 'dti' END
    ]) AS lookup_name
    FROM valid_loans
)
WHERE lookup_name IS NOT NULL
GROUP BY lookup_name, acquisition_quarter
