"""Retail food price analytics on Spark: raw feed documents, cleaned tables, marts and reports."""
