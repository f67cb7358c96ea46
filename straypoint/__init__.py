"""straypoint: cluster-based outlier detection for large tables of 2-D points, on Spark.

Raw ``x,y`` text lines or typed point rows are cleaned, min-max scaled per
dataset, covered with many small k-means clusters, and every point is scored
by its distance to its own cluster center.  A point is an outlier when that
distance exceeds its cluster's ``mu + a * sigma``.

Layout:

* ``sources``   -- reading the landed tables and text files; CSV sinks.
* ``functions`` -- Column expressions (line parsing, scaling, distances,
  the outlier criterion, fixed-point text).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- whole jobs over a folder of tables, one function per job.
* ``streaming`` -- Structured Streaming versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"
