"""Distributed join, ranking and search algorithms that Spark lacks or would run in one task."""
