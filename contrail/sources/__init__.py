"""Readers: landed tables, zip deliveries, extract files and message streams."""
