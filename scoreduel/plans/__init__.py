"""Multi-step batch jobs that take inputs and output locations and write their results."""
