"""Readers that parse the raw deliveries into typed staging rows."""
