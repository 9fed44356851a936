"""Jobs that process department source files in the landing zone."""
