"""DataFrame transformations for reports, audits, business rules and cascading changes."""
