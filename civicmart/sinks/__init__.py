"""Writers: versioned table replacement, per-key partition replacement and report export."""
