"""Incremental loads for tables where a full refresh would be too expensive or would change keys.

The caller assigns load numbers. Loads are idempotent, so they can be safely rerun after a crash.
"""
