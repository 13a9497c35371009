"""Per-user features and labels from payments, listening logs and member profiles."""
