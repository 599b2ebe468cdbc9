"""Sinks that export curated tables to the serving layer: CSV directories, relational tables and their DDL."""
