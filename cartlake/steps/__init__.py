"""Individual steps from the exports to the published item fact, for debugging unexpected rows."""
