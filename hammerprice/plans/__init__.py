"""Composed jobs over the operators: price history, discovery, ingest and refresh."""
