"""Spark jobs for fraud detection on bank transfers and login behaviour."""

__version__ = "0.1.0"
