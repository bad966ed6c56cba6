"""Column expressions: bands, flags, code labels and landing-name parsing."""
