"""Playback analytics for a video service, built on Spark DataFrames and Structured Streaming."""

__version__ = "0.1.0"
