"""Operators for preparing training text: extraction, scoring, deduplication, mixing."""
