"""Shared column expressions for dates, ids, CSV fields, paths and business rules."""
