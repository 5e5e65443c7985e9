"""Readers for the mail tables and the raw line stream."""
