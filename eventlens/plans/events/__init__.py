"""Window and sequence operators applied to a generic table of timestamped events."""
