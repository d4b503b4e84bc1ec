"""Data mart tables and views used by the dashboards."""
