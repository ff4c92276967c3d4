SELECT least(greatest((v.vs4_trimerge - 580) // 40, 0), 5) AS from_band,
       least(greatest((u.vs4_trimerge - 580) // 40, 0), 5) AS to_band,
       count(*) AS loan_count, avg(u.vs4_trimerge - v.vs4_trimerge) AS avg_change,
       count(*) / sum(count(*)) OVER (PARTITION BY from_band) AS migration_share
FROM valid_loans v JOIN newest_updates u USING (loan_identifier)
WHERE v.vs4_trimerge IS NOT NULL AND u.vs4_trimerge BETWEEN 300 AND 850
GROUP BY from_band, to_band
