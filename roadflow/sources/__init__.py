"""Readers for the staged tables, the raw archive and the poll log."""
