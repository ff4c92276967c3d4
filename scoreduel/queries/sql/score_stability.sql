WITH banded AS (
    SELECT score_name, acquisition_quarter, least(greatest((score - 580) // 40, 0), 5) AS band
    FROM (UNPIVOT valid_loans ON fico_score, vs4_trimerge INTO NAME score_name VALUE score)
), shares AS (
    SELECT score_name, acquisition_quarter, count(banded.band) AS n,
           (n + 0.5) / (sum(n) OVER (PARTITION BY score_name, acquisition_quarter) + 3) AS q,
           (sum(n) OVER (PARTITION BY score_name, band) + 0.5) / (sum(n) OVER (PARTITION BY score_name) + 3) AS p
    FROM (SELECT *, unnest(range(6)) AS band FROM (SELECT DISTINCT score_name, acquisition_quarter FROM banded))
    LEFT JOIN banded USING (score_name, acquisition_quarter, band)
    GROUP BY score_name, acquisition_quarter, band
)
SELECT score_name, acquisition_quarter, CAST(sum(n) AS BIGINT) AS loan_count,
       sum((q - p) * ln(q / p)) AS stability_index
FROM shares GROUP BY score_name, acquisition_quarter
