"""Data quality checks for issues a refresh silently accepts: invalid rows, conflicts, drift and mismatched keys."""
