"""Shared Spark runtime utilities: session setup, scratch storage, file system access and concurrent jobs."""
