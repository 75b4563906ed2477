"""Streaming per-key aggregates over files, sockets and topics, published as changelogs."""

__version__ = "0.2.0"
