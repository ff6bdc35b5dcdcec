"""Approximate aggregations that use bounded-size sketches to avoid shuffling all distinct values."""
