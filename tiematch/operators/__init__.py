"""Preference-table, solver and audit operators."""
