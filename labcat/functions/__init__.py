"""Column expressions shared by the operators: session keys, paths, times."""
