"""Column expressions: JSON checks, text rendering, string hashes, directory names."""
