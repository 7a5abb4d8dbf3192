"""cartwheel: retail basket mining, recommendation and machine-failure models on Spark.

Subpackages:

- ``sources``: readers for the raw tables and parsers for raw CSV export lines.
- ``functions``: column expressions for cleaning and parsing text fields.
- ``operators``: reusable DataFrame operators (baskets, itemsets, rules,
  splits, scans, metrics, classifiers, factorisation).
- ``plans``: the end-to-end jobs built from those operators.
- ``streaming``: Structured Streaming forms of the incremental jobs.
"""

__version__ = "0.1.0"
