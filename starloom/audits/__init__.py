"""Data quality checks to run on the feeds before or after a load."""
