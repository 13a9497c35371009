"""Data quality checks that validate raw inputs against the feature job's assumptions."""
