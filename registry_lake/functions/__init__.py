"""Column expressions: dates, numbers, text, geography and file names."""
