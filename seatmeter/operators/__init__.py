"""Analyses implemented as DataFrame transformations.

An operator that reuses an aggregate eagerly materializes it to shared storage to avoid rescanning the report.
"""
