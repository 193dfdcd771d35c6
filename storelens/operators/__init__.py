"""Reusable DataFrame -> DataFrame operators: binning, grouping, top-k, cleaning."""
