"""Operators for preparing training text: filters, scans, deduplication, tokens, packing, search."""
