"""Imports from upstream systems and exports to the CRM loader."""
