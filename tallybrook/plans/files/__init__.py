"""Loading and aggregating CSV files of sensor readings."""
