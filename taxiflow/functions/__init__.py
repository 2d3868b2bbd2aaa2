"""Column-level building blocks: the trip schema, JSON decode and encode, derived fields."""
