"""Silver layer: clean raw documents into typed, date-partitioned price tables."""
