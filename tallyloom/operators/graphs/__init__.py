"""Network analysis on ``graph, a, b`` edge tables of simple undirected graphs, storing each edge once with a < b."""
