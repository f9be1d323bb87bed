"""Reports on alarms, outages, tickets, revenue, orders and device files."""
