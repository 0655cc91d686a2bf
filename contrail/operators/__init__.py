"""Reusable DataFrame operators: cleaning, metrics, ranking, joins, graphs, sketches."""
