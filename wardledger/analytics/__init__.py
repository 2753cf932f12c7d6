"""Reports, chart data and audits for the patient and billing tables."""
