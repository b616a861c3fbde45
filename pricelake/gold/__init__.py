"""Gold layer: small, precomputed marts that reports read instead of the full price history."""
