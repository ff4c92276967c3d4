SELECT loan_identifier, reported_at, scored_at,
       (epoch_us(scored_at) - epoch_us(reported_at)) // 1000000 AS lag_seconds, fico_score, vs4_trimerge
FROM merged
WHERE abs(epoch_us(scored_at) - epoch_us(reported_at)) <= 168 * 3600000000
