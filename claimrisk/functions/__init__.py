"""Column expressions: labels, bands, tiles and weight-of-evidence arithmetic."""
