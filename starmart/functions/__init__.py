"""Column expressions of the sales model: keys, names, measures and CSV field parsing."""
