"""Training-corpus operators: tokenizing, extraction, filtering, deduplication, scoring, sharding and archives."""
