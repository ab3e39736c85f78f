"""Job definitions. Each job takes ``(spark, data_dir, settings)`` and returns a DataFrame."""
