"""Column expressions and per-page helpers."""
