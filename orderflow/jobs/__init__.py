"""Runnable jobs: each takes a SparkSession and the folder of raw tables and returns a DataFrame."""
