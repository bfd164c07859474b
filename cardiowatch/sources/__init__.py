"""Readers for the tables, the exported CSV lines and the message topic."""
