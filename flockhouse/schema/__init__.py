"""Table definitions for the raw layer and the star schema."""
