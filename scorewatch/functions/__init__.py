"""Column expressions shared by the operators: missing tests, bands, rounding, UTC calendars."""
