"""Stored tables that are updated incrementally with each load, without rescanning the history."""
