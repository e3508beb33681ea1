"""DataFrame operators: each takes a DataFrame (first) and returns a DataFrame.

They are plain functions, so they chain with ``df.transform(op, ...)``.
"""
