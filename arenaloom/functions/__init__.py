"""Column expressions: the per-row cleaning rules, written with Spark's built-in functions.

Each function takes and returns ``Column`` objects, so it stays inside whole-stage
code generation and never leaves the JVM.
"""
