"""Build and load the star schema's four dimension tables and six fact tables."""
