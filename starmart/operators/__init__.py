"""Reusable DataFrame operators: dense keys, lookups, grouped rates, ordering, quality checks, sketches, graphs."""
