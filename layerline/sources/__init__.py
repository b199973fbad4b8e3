"""Reading sources and writing catalog tables."""
