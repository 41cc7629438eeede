"""Lookups and searches that support staff run while investigating a case."""
