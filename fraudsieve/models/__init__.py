"""Fraud models: fitting, scoring, saving and loading."""
