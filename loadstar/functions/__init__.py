"""Column expressions: text parsing, day keys, JSON access and event time.

Everything here returns a ``Column`` built from Spark's own functions, so it runs
inside whole-stage code generation on batch and streaming DataFrames alike.
"""
