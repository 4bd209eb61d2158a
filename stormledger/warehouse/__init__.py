"""Warehouse table definitions, storage and key constraint validation."""
