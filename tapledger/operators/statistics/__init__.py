"""Statistics over the full history: traffic, approval rates, outages and incomplete clearing days."""
