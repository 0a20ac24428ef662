"""Column expressions for cleaning and parsing text, amounts, dates, headers and payloads."""
