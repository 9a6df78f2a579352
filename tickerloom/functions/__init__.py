"""Column expressions and the small batch helpers that run inside Python workers."""
