"""Build, query, incrementally update and evaluate the stored dataset."""
