"""Column expressions shared by the operators: type classes, value text, names."""
