"""Relational and graph operators that keep partitions balanced under heavy key skew."""
