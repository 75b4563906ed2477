"""Producing, converting and applying changelogs."""
