"""privlytics: privacy-preserving user analytics on Apache Spark.

The package finds personal data in tables, anonymizes it under field-level
policies (keyed hashing, tokenization, masking, generalization, suppression,
noise and encryption) and computes cohort, subscription, product and event
metrics over batches and streams.  Every operator is a lazy
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst keeps whole-stage code generation, predicate pushdown and column
pruning for all of them.

Layout:

* ``functions``  - Column builders (HMAC, masks, parsers, detection rules).
* ``operators``  - DataFrame transforms (anonymization, discovery, analytics).
* ``sources``    - readers and writers (Parquet zones, JSON Lines, CSV, JDBC).
* ``streaming``  - Structured Streaming sources, decoders and stateful jobs.
* ``plans``      - end-to-end jobs and the named queries over a table folder.
"""

__version__ = "0.1.0"
