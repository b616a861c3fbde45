"""Price trends: lookbacks, rolling statistics, change histories, indices and summaries."""
