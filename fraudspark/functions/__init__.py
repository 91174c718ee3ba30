"""Column expressions and Arrow helpers shared by the operators."""
