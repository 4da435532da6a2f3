"""Column expressions: rounding, grade scales, exact aggregates, text, JSON and message templates.

All of them use built-in Spark functions, so they run in the JVM with no Python worker.
"""
