"""DataFrame transformations that can be chained with ``DataFrame.transform``.

Transformations that learn from data have two parts: a ``fit_*`` function that returns parameters
as plain values, and a function that applies them to the training data, new data or a stream.
"""
