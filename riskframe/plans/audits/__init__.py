"""Data quality checks to run on the input loan tables before building features."""
