"""Earnings models.

Sums of cross-products are sufficient statistics for any least-squares fit, regularised or not.
Spark computes them in one aggregation (``moments``), any number of models can then be solved from
them (``linear``), and predictions are plain column expressions (``scoring``). Fitting ten models
therefore takes no more scans of the trips than fitting one.
"""
