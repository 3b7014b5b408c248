"""Batch jobs that write several tables and publish them together."""
