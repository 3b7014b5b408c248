"""Analyses for pastoral follow-up that go beyond the dashboards."""
