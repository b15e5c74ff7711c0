"""Tests for the seatmeter package."""
