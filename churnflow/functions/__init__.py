"""Column expressions: feature formulas, bands, normalisation, parsing, statistics."""
