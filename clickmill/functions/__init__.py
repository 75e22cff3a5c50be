"""Column expressions for parsing raw strings and computing business flags and ratios."""
