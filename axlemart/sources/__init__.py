"""Ingest URLs and downloaded files into raw tables.

Spark's file readers cannot open archives, match columns by name across files, or reject an entire malformed
file. A lightweight Python step therefore splits each file into records. Spark then parses fields, matches
headers, enforces the field count rules, and infers and casts column types.
"""
