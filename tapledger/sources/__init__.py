"""Readers for the back-office tables, key lists, worker logs and the live database."""
