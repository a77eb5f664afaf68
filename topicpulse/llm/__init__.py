"""Training-data preparation: filters, scans, near-duplicate removal, tokens.

Nothing else in the package imports this sub-package; it imports only the
general session helpers. Each operator module takes DataFrames and returns
DataFrames; ``jobs`` holds the ready-made jobs of ``(spark, data_dir)``.
"""
