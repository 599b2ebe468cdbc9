"""Jobs that move data between layers: ingest, profile, clean, model and export, run individually or as one refresh."""
