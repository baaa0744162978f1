"""Customer-response modelling on Spark.

The package reads delivered vehicle-insurance cross-sell records, encodes
them to integers, profiles them, prepares features, trains and tunes a
weighted random forest, evaluates it and scores new requests. Every step is
a DataFrame transformation: row work runs on the executors, and only small
fitted state (a premium range, a feature list, a category map, a model)
reaches the Spark driver.

Subpackages:

* ``functions`` - column expressions: text parsing, keyed random draws,
  metric formulas and the chi-square tail probability.
* ``sources`` - readers and writers: record tables, delivered CSV lines,
  prediction files.
* ``operators`` - the building blocks: encoding, profiling, feature
  preparation, sampling, evaluation, PCA, forest training.
* ``plans`` - the composite jobs (prepare, train, score) and the named
  reports over a data folder.
* ``streaming`` - Structured Streaming versions of ingestion, profiling,
  daily response rates, scoring and the current-record table.
"""

from propensity.spec import ModelSpec, DEFAULT_SPEC

__all__ = ["ModelSpec", "DEFAULT_SPEC"]
