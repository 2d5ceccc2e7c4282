"""Relational operators over DataFrames: filters, joins, aggregates, windows, ordering, sets."""
