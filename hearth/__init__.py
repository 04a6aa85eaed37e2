"""hearth: distributed analytics for wide consumer-household tables on Spark.

Subpackages:

* ``sources``   -- reading the household table, its export parts, the column
  dictionary, CSV extracts and the export folder listing; incremental loads.
* ``functions`` -- column expressions (flag encoding, sentinel repair, decimal
  parsing, seeded hashing).
* ``operators`` -- DataFrame-to-DataFrame building blocks: profiling, segment
  statistics, correlation, PCA, k-means, tree models, sampling, validation.
* ``plans``     -- the end-to-end jobs, one function per report or model,
  each taking ``(spark, data_dir)`` and returning a DataFrame.
* ``streaming`` -- Structured Streaming versions of the delivery monitors.
"""

__version__ = "0.1.0"
