"""Column expressions and the transformations that config rows can reference by name."""
