"""Column expressions for lots, fractions, prices and names. All of them run in the JVM.

An argument of type ``str`` is a column name or any SQL expression.
"""
