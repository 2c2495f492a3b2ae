"""Trajectory operators: DataFrame-to-DataFrame steps built from Spark expressions."""
