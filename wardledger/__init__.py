"""Clean, load and report on hospital admissions and billing data with Apache Spark."""
