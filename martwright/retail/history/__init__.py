"""Customer and price history, and the queries built on it."""
