"""Reusable DataFrame operators: cleaning, keys, joins and fault injection."""
