"""Daily and monthly reports for transit operators, written as CSV."""
