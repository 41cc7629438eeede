"""Audits and reconciliations: checks that the tables are consistent with each other and with the configuration."""
