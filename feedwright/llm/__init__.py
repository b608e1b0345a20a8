"""Training corpus preparation: filtering, extraction, deduplication, mixing, tokenisation and search."""
