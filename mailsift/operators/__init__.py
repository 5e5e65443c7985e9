"""DataFrame-to-DataFrame operators of the mail pipeline.

Each operator takes DataFrames and plain parameters and returns a lazy
DataFrame, so callers can chain them and Catalyst plans the whole chain.
"""
