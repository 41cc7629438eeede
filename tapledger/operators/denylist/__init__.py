"""Operator deny lists, which are stored only as a change log of additions and removals (``stoplist_inc``)."""
