"""Storing, previewing and publishing stage results."""
