"""DataFrame transformations that use the caller's SparkSession without modifying its configuration."""
