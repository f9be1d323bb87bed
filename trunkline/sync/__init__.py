"""Sync gold data to the CRM, the configuration management database (CMDB) and BI tools."""
