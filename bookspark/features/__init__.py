"""Feature engineering for bookings, the combined feature table and exploratory analysis."""
