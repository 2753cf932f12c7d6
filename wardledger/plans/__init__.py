"""Multi-step batch jobs that read inputs and write their outputs to storage."""
