"""storelens: app-store catalog analytics on Spark DataFrames.

Raw listing exports are typed, cleaned, deduplicated and banded into a
prepared catalog; reports, profiles, change-feed merges and streaming
monitors are built on top of it with Spark's own operators.
"""

__version__ = "0.1.0"
