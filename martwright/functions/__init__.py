"""Column expressions shared by the operators: validators, parsers, date keys, ratios."""
