"""Readers for input tables and export files."""
