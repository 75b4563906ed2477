"""Execution of user-supplied table declarations and SQL statements."""
