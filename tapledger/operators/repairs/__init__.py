"""Bulk repairs.

A repair takes a table and returns it with corrected values and a ``changed`` flag. Its job writes the
result as a new snapshot and never modifies the input. Repairs are idempotent.
"""
