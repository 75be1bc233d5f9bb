"""Readers, writers and connectors for the monitoring tables."""
