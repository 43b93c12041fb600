"""Structured Streaming jobs: table replay, stateless landing, built-in windows,
and order-dependent windows whose state is kept in versioned tables."""
