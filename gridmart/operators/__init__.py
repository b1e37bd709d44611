"""Generic DataFrame operators, independent of the warehouse schema: keys, ordering and measures are arguments."""
