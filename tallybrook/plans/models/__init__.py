"""Statistics and models computed from the full historical data."""
