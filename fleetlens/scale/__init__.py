"""Skew-tolerant joins, ordering and staging for when one host produces a large share of rows."""
