"""Column expressions: every function takes and returns ``Column`` objects.

They compile to built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""
