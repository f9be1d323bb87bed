"""Streaming jobs for the alarm, ticket and change feeds."""
