"""Column expressions, plus array kernels for cases where built-in expressions are too slow."""
