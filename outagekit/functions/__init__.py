"""Column expressions used by the operators: calendar arithmetic, exact
rounding, duration text and device-name parsing."""
