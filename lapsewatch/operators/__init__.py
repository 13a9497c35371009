"""General-purpose DataFrame operators that stay parallel regardless of data skew."""
