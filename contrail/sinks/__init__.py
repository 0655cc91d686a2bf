"""Writers: text extracts, typed tables and stored result tables."""
