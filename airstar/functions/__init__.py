"""Column expressions: code rules, period parsing, null-safe arithmetic, route labels.

Everything here returns a ``Column`` built from Spark's own functions, so it runs
inside whole-stage code generation.
"""
