"""Column expressions: tree descent, feature checks, number formatting, CSV fields."""
