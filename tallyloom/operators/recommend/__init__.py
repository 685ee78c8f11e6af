"""Recommendation operators for market basket and ratings data."""
