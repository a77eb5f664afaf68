"""Whole jobs. Each ``*_job`` function takes ``(spark, data_dir)`` plus
parameters with the documented defaults and returns its result DataFrame."""
