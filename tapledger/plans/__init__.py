"""Query plan helpers that handle data skew, where one card, file or operator has a large share of the rows."""
