"""Graph algorithms on credits and ratings. Each iteration is materialized, so executor loss recomputes at most one."""
