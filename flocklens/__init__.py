"""Audience analytics for social-network groups, on Apache Spark."""

__version__ = "0.1.0"

HOME_GROUP_ID = 1
"""Default id of the group being promoted; jobs can override it."""
