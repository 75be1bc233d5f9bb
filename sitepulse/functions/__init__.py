"""Column expressions and ordered helpers shared by the operators."""
