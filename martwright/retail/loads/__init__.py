"""Incremental loads for events and storefront orders."""
