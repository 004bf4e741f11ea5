"""Generic DataFrame operators with no revenue-specific logic: graphs, ordering, intervals and merges."""
