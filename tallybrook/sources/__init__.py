"""Batch and streaming readers for text files, sockets, topics and stored tables."""
