SELECT * FROM loan_tape JOIN loan_scores USING (loan_identifier)
