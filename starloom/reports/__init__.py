"""Business reports on the star schema and the clean feeds."""
