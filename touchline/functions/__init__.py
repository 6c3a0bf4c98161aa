"""Scalar expression helpers. Column arguments are strings: column names or SQL expressions."""
