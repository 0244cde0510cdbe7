"""Column expressions for parsing text, identifiers, amounts, periods and links."""
