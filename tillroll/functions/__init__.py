"""Column expressions and session functions shared by the operators."""
