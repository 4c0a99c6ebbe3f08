"""Text corpus preprocessing for language model training.

Filtering: ``quality``, ``language``, ``url_filter`` and ``decontamination``. Deduplication and
similarity: ``simhash``, ``substrings`` and ``neighbours``. Output: ``sharding``, ``packing`` and
``token_files``. ``queries`` applies each of them to a data folder. Nothing else in the library
imports this package.
"""
