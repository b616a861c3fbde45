"""Data quality: generic checks, feed audits and cross-layer reconciliation."""
