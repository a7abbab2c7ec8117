"""Column expressions shared by the operators: JSON fields, times and text."""
