SELECT *, vs4_trimerge - fico_score AS score_difference FROM rule_breaks WHERE reasons = ''
