"""Column expressions that define the business terms: dates, attributes and measures."""
