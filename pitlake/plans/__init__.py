"""Composed jobs: the dataset graph, named queries and the full rebuild."""
