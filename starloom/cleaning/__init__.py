"""Rules that cast each departmental feed's columns and split it into clean rows and issue rows."""
