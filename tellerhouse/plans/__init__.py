"""Warehouse load jobs, from single-table loads to the full daily pipeline."""
