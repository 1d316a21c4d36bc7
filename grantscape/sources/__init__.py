"""Readers for landed tables, raw result pages and the keyed JSON record store."""
