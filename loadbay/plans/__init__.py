"""The staging load: transformations from sources to CRM tables, and the runs that write them.

A plan is a function that takes ``Sources`` and a ``RunConfig`` and returns a DataFrame::

    channels, people ──> channel accounts, channel addresses, channel contacts
    recent shipments ──> products
      └─ eligible shipments ──> accounts ──┬──> orders ──> assets
                            ──> addresses ─┴────────────────┘
"""
