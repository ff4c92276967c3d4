SELECT loan_identifier, original_interest_rate, original_upb, vs4_trimerge, vs4_current_method
FROM merged
ORDER BY ALL NULLS FIRST
LIMIT 5
