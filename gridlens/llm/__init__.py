"""Text operators for preparing training corpora: filtering, deduplication, search, encoding, packing."""
