"""Visitor analytics: lifetime metrics, sessions and the view-to-purchase funnel.

A crawler can generate a large share of all events, so nothing here sends all of a visitor's events
to one task. To avoid skew, rows are pre-aggregated or split into time blocks.
"""
