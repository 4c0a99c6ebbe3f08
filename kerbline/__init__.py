"""Ride-hail trip analytics on Spark: curation, earnings analysis and earnings models."""

from kerbline.study import DEFAULT_STUDY, Month, Period, Study

__all__ = ["DEFAULT_STUDY", "Month", "Period", "Study"]
