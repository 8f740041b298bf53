"""kinrank: friendship-graph and business-review analytics on Spark DataFrames.

Subpackages:

* ``functions`` -- column expressions (text trimming and splitting, exact
  rounded means, pair keys).
* ``sources`` -- declared table schemas, parsers for delivered text lines and
  the tab-separated result format.
* ``operators`` -- DataFrame -> DataFrame building blocks: friend sets,
  mutual friends, triangles, ratings, data-quality checks, change merging,
  iterative graph algorithms and sketches.
* ``plans`` -- complete jobs, each a function of ``(spark, tables_dir)``
  returning a DataFrame, plus writers for their text outputs.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
* ``cli`` -- the four text-file jobs as command lines over raw files.
* ``session`` -- the shared checkpoint folder, cluster settings, materialization.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session", "cli"]
