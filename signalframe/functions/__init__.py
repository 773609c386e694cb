"""Column functions that compute a new value from the values in each row."""
