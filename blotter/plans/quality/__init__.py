"""Data quality audits of the raw feeds and the loaded data."""
