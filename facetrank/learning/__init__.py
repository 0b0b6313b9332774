"""Models learned from ratings, credits and search feedback. Training and inference use joins and aggregations."""
