"""Models trained on warehouse data. Each is fitted on its full training set and predicts the remaining rows."""
