"""Operators that turn a text corpus into training data, each built on Spark's own partitioning."""
