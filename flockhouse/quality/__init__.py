"""Data quality checks for the raw layer and the star schema."""
