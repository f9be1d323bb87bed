"""Gold layer: business tables for dashboards and downstream systems."""
