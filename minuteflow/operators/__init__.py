"""DataFrame operators over bar tables."""
