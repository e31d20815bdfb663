"""Skew-resistant query plans that keep partitions balanced in the presence of hot keys."""
