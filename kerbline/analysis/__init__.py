"""Earnings and demand by location, time, service and weather, over all trips.

Trips are aggregated first, using map-side partial aggregation so that busy zones do not cause
task skew. Names, ranks and classes are then computed on the summary, whose size depends on the
number of zones and hours rather than the number of trips.
"""
