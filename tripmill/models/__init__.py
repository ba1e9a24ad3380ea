"""Models trained on trips. A fitted model is itself a DataFrame, so it can be written, read back and joined."""
