"""Business reports on portfolio changes, revenue sources and related accounts."""
