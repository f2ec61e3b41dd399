"""Flight operations and route economics on Apache Spark."""

__version__ = "0.1.0"
