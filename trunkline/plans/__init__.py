"""End-to-end pipeline runs across all layers, and the ledger that records them."""
