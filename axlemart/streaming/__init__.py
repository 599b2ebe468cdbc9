"""Structured Streaming jobs that keep tables up to date between refreshes.

Corrections can arrive years late and must still be applied, so no job uses a watermark. State is keyed by
record, complaint or station, never by a group that could become a hot key.
"""
