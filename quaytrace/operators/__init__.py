"""Reusable DataFrame operators: payload decoding, dimension lookups, the
bill-container relation, conditional merges, windows, stream joins and pushes."""
