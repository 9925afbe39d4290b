"""Harvested map server catalogs, and validation that binds load settings to remote layers."""
