"""keelson: a Spark-native engine for preparing a passenger manifest and classifying it.

The package turns raw manifests into model-ready features, tunes and saves a
decision tree, and scores new passengers in batch or as a stream.  Everything is
expressed as DataFrame transformations, Spark SQL expressions and ``pyspark.ml``
stages, so Catalyst plans the work and it scales out with the cluster.

Subpackages:

* ``functions`` -- column expressions (title parsing, ticket codes, keyed hashes).
* ``operators`` -- DataFrame operators (merge, encode, evaluate, profile, trees).
* ``sources``   -- tables, CSV files, raw CSV export lines and saved models.
* ``plans``     -- the pipeline specification, its stages and the named queries.
* ``streaming`` -- exactly-once ingestion and scoring of the boarding feed.
"""

__version__ = "0.1.0"
