"""Jobs: each reads the mail tables from a folder and returns a DataFrame.

A job is a function ``job(spark, folder)``; it composes the operators into
one lazy plan (or, for model fitting, a few small actions followed by a lazy
plan) so Catalyst can prune columns and push filters into the scans.
"""
