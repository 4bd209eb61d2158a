"""File access and scratch storage shared across the cluster."""
