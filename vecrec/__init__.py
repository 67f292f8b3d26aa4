"""Embedding-based product recommendation and load-test analytics on Spark.

The package answers text queries against a product catalog by cosine
similarity (exact or through an approximate cell index), assembles service
responses, and turns load-test request logs into latency reports.  Every
public function takes and returns Spark DataFrames or Columns; heavy numeric
work runs inside Arrow-batched tasks that Spark partitions and shuffles.

Sub-packages:

* ``sources``   - declared schemas, ingestion with quarantine, table writers.
* ``functions`` - column functions: vector maths, text embeddings, quantiles.
* ``operators`` - search, recommendation, catalog reports, latency reports.
* ``plans``     - named jobs that read raw tables from a folder and return a
  DataFrame, one per report or search the package offers.
* ``streaming`` - Structured Streaming versions of the search and the
  latency summary.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
