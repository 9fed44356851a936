"""Readers and writers: raw feeds, landing files, stored tables and databases."""
