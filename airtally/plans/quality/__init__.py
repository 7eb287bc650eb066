"""Data quality checks for feed content, latency and completeness."""
