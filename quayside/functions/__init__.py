"""Column -> Column helpers: text, JSON scalars, money and dates."""
