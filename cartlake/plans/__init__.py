"""Jobs that load and maintain the lake and the warehouse, by full refresh or incrementally."""
