"""Readers for the operator's databases, table exports, message feeds and file drops."""
