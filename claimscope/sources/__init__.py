"""Schemas, readers, writers and catalog publishing for the claims tables."""
