"""Column expressions.

Column arguments are passed as column names or SQL expressions. Each function returns a ``Column``
that uses only built-in expressions and is independent of the session time zone.
"""
