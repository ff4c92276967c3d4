-- Every cohort row twice, once under each score.
SELECT *, 'fico_score' AS score_name, fico_score AS score FROM cohort
UNION ALL
SELECT *, 'vs4_trimerge', vs4_trimerge FROM cohort
