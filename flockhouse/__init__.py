"""A church membership and attendance warehouse built on Spark."""
