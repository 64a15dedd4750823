"""Column expressions and small DataFrame building blocks shared by operators."""
