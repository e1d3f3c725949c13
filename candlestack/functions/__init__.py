"""Column functions: clock and time-zone arithmetic, and strict number parsing."""
