"""Preparing text for language-model training: scoring, cleaning, deduplicating, mixing and packing documents.

Nothing else in the library imports this package.
"""
