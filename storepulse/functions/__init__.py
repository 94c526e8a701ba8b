"""Column-level helpers: typed JSON field access, time parsing, rounding."""
