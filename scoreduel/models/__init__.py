"""Training, evaluation and persistence of delinquency models."""
