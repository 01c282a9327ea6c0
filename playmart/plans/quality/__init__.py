"""Data quality audits for the raw feeds, staging tables and star schema."""
