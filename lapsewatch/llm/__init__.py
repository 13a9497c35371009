"""Text corpus preparation for LLMs: cleaning, deduplication, tokenization and packing."""
