"""Column expressions: parsing, fitting and folding text, calendar attributes, money."""
