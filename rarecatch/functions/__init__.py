"""Column expressions shared by the operators: hashing, encodings, rules and metrics."""
