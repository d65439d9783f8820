"""Reusable DataFrame operators: projections, filters, joins, aggregates and keys."""
