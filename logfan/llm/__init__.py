"""Training-data preparation: deduplication, filtering, formatting and mixing of text corpora."""
