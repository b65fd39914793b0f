"""Duplicate detection for CRM records: customers, contacts, addresses and units."""
