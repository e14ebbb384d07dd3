"""Trend analytics for software-repository metadata, built on Spark DataFrames."""

__version__ = "0.1.0"
