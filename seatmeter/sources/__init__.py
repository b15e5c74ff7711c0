"""Readers for delivered report files, their archive and Parquet snapshots."""
