"""Utilities for persisting outputs and intermediate tables to shared storage."""
