"""Column expressions: conversions, the fiscal calendar, ratios and screening criteria."""
