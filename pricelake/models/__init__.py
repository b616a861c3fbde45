"""Statistical and iterative models: forecasts, imputation, price levels, clusters, item linkage."""
