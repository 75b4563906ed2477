"""Per-key aggregates of typed records, and the tables that store them."""
