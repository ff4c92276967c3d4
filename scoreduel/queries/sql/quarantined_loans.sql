SELECT loan_identifier, acquisition_quarter, fico_score, vs4_trimerge, original_ltv, original_dti, reasons
FROM rule_breaks WHERE reasons <> ''
