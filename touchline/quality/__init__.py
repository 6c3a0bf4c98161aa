"""Data quality tests and audits."""
