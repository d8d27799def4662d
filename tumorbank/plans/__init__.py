"""The named jobs. Each is a function of ``(spark, data_dir)`` that returns a DataFrame over that folder's tables."""
