"""Structured Streaming jobs over daily sales rows and raw export files.

Streams read files as they land in a folder (``sources``); each job writes
its results to stored tables that survive restarts (see ``batches``).
"""
