"""Readers and writers for data outside the warehouse: drop folders, databases and landed tables."""
