"""Column expressions shared by table builds and reports."""
