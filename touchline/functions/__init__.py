"""Column expressions for dates, results, probabilities and CSV text."""
