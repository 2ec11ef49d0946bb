"""Column-level helpers: tolerant parsing, address parts, month names and UDFs."""
