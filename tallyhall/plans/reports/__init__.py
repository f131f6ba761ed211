"""Operator reports: user and group counts, data quality, history, engagement and fraud detection."""
