"""Column expressions built from Spark's own functions, shared by the operators."""
