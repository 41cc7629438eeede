"""Analyses of unpaid fares: how debts arise, how old they are, who owes them and how they are recovered."""
