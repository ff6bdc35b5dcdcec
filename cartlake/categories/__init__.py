"""Category tree traversal at arbitrary depth, and activity rollups over the hierarchy."""
