"""Entry points that build the warehouse's feeds, layers, tables and exports, or run individual steps."""
