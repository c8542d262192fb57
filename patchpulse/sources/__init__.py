"""Readers of landed review-system responses and the project catalog."""
