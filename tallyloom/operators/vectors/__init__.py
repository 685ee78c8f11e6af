"""Feature vector operators: nearest neighbours, decomposition and clustering."""
