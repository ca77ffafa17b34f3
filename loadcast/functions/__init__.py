"""Column expressions: text parsing, calendar flags and time arithmetic.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python worker.
"""
