"""Catalog plans: preparation, reports, profiles, change-feed merges and mining jobs."""
