"""Business logic for the trip store: feed ingestion and queries over stored trips."""
