"""Operator configuration: comparison, cloning and the card-prefix reload."""
