"""cairn: statistics and distributed linear algebra on large tables with PySpark.

Subpackages:

* ``sources``: text-line parsers (pairs, series, vectors, LIBSVM) with a
  quarantine for bad lines, and the measurement feed with deduplication and
  an idempotent upsert;
* ``functions``: Column expressions (range buckets, hashed uniforms, the
  normal CDF), dense/sparse vector conversions and p-value helpers;
* ``operators``: summaries, ranks, correlation, sampling, chi-square and
  Kolmogorov-Smirnov tests, coordinate/block matrices, QR and approximate
  statistics, all DataFrame in, DataFrame out;
* ``plans``: ready-made jobs over a folder of tables;
* ``streaming``: Structured Streaming jobs over arriving drops.
"""
