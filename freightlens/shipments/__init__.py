"""Data quality checks and preparation of raw shipments for reporting."""
