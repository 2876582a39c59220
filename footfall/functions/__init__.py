"""Column expressions for timestamps, measures, placeholder values and category rules."""
