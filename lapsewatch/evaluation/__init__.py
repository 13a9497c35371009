"""Evaluation of served models based on their logged scores and incoming requests."""
