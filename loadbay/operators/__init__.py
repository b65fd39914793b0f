"""Generic DataFrame transformations with no shipment or CRM business logic."""
