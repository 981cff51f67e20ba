"""Reusable DataFrame operators: dedup, graph degrees, weighted means, ranking, skew, k-means."""
