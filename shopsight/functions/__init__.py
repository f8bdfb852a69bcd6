"""Column expressions shared by the analyses: money, ratios, calendar and ranking."""
