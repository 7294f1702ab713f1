"""Column expressions: day counts to years, bands, rounded percentages."""
