"""Feature engineering jobs for flight data."""
