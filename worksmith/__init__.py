"""worksmith: enrich, check and release a catalog of scholarly works with Spark.

The package joins classifier outputs, language-detector labels and research
cluster assignments onto a spine of works through a cross-catalog crosswalk,
checks each new build against the previous release, and then promotes,
snapshots, documents, exports and publishes it.  Everything is expressed with
Spark's DataFrame operators so that Catalyst plans the joins, pushes filters
into the Parquet scans and keeps the work on the executors.

Sub-packages:

* ``functions`` -- column expressions (three-valued flag roll-up, reliable
  language labels) and the column-spec to schema mapping.
* ``operators`` -- DataFrame to DataFrame building blocks: crosswalk joins,
  membership flags, left-join folds, counts, drift checks and profiles.
* ``sources`` -- reading inputs and the release store: staging, production
  generations, dated snapshots, JSON Lines exports and versioned releases.
* ``plans`` -- the composed enrichment and the monthly refresh.
* ``streaming`` -- the enrichment kept current over a stream of new works.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
