"""Readers for the store tables and the raw export files."""
