"""Readers and writers for files, databases, document collections and the catalog."""
