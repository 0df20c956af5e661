"""Streaming jobs that incrementally update persisted tables.

Each call processes the data that has arrived since the last call with the same ``output`` and returns
the updated table. An interrupted call is safe to retry.
"""
