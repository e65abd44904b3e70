"""Training-data operators: scoring, extraction, deduplication, sharding and tokens."""
