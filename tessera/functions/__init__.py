"""Column expressions: exact rounding and ratios, table enrichments, instrument labels."""
