"""The star schema: dimension and fact tables derived from staging data."""
