"""Weather risk and marketing digests for campaign teams, built on Apache Spark."""

__version__ = "0.1.0"
