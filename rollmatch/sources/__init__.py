"""Readers and writers for export files, stored tables, databases, labels and models."""
