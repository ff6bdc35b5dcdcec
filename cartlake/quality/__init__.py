"""Data quality checks for the source data and the item fact.

Ingestion rejects no rows, and the item fact silently drops or duplicates items. These jobs report
where that happens and can quarantine invalid rows.
"""
