"""Writers for commit-based tables, the versioned object log and plain files."""
