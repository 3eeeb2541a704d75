"""Recommendations and community health statistics from restaurant reviews, on Spark."""

from dinelens.settings import Settings

__all__ = ["Settings"]
