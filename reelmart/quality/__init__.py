"""Data quality: pre-load source validation and post-load warehouse audits."""
