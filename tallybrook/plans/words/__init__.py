"""Counting and ranking the words in lines of text."""
