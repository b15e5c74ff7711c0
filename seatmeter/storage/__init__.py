"""Output storage: catalog tables and the shared scratch folder."""
