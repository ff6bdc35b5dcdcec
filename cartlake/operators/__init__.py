"""DataFrame operators that keep partitions balanced under key skew.

They are domain-agnostic: each takes DataFrames and column names.
"""
