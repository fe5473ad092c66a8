"""Column expressions and per-row numeric kernels."""
