"""Queries and jobs over the landed tables; each query takes (spark, root) and returns a DataFrame."""
