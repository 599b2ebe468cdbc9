"""The vehicle warehouse: owner complaints, fuel economy ratings and fuel stations."""
