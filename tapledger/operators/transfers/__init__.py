"""Data transfer jobs: extract from the live database, load cleaned tables and publish to downstream consumers."""
