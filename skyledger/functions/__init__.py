"""Reusable Spark SQL expression builders.

Each function takes SQL expression strings (usually column names) and returns a SQL expression
string. This lets DataFrame code and published dashboard views share the same logic, and keeps all
evaluation in the JVM.
"""
