"""Build, validate and query a star-schema warehouse for a film rental chain on Spark."""

__version__ = "0.1.0"
