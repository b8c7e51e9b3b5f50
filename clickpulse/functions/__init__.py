"""Column expressions: window bounds, record rendering, CSV fields, exact means, string hash."""
