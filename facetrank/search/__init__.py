"""Search and rank movies by people and genres, for a single search or a batch."""
