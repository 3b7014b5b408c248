"""Dashboard reports, one module per subject area. Each report takes a `Star` and returns a DataFrame."""
