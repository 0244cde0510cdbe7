"""Sinks for staging CSVs, versioned tables and the warehouse."""
