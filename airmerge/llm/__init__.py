"""Text preparation for LLM training: extraction, filtering, deduplication and packing."""
