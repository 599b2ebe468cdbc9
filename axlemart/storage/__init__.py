"""Storage for tables and files: data layers and the cluster's shared scratch folder."""
