"""Column-level functions for numeric parsing, supplier codes, CSV fields, random draws and vectors.

Expressions applied to hundreds of columns are built as SQL strings. A single `selectExpr` then replaces
thousands of `Column` calls, each of which would need a round trip to the JVM.
"""
