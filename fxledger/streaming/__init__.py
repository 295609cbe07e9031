"""Structured Streaming jobs over the transaction feed."""

from fxledger.streaming.feed import FeedStreams, read_feed

__all__ = ["FeedStreams", "read_feed"]
