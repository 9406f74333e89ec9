"""Analytics for a small-business loan book, written as Spark jobs."""

__version__ = "0.1.0"
