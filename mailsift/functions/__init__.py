"""Column expressions: JSON envelopes, labels, tokens, hashing and stemming.

These return ``Column`` objects built from Spark's own functions, so they run
inside whole-stage code generation and work the same in batch and streaming
plans.  Only stemming calls into Python, through an Arrow-batched UDF.
"""
