"""Health checks that a scheduler runs every few minutes.

Each returns its findings as rows and passes a ``status`` to ``notify``: 0 for OK, 2 for critical.
"""
