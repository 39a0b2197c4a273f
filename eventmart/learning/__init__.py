"""Models trained on user behaviour and persisted for reuse."""
