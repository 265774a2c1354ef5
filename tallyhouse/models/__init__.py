"""Models trained on the curated transactions."""
