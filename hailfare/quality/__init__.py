"""Data quality audits that run before or after loading."""
