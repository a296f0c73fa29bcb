"""Data quality checks to run on the source tables before the feature jobs."""
