"""Time windows, sessions and alerts over sensor readings and user activity."""
