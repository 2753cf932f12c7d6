"""Predictive models for length of stay, cost, payment risk and admissions."""
