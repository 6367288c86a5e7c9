"""gradewise: cohort analytics and modelling on exam-result tables, built on Spark.

The package cleans and profiles result logs, builds rank and percentile tables, derives
row features, fits per-group distributions, trains and fuses classifiers, clusters
students and evaluates the results.  Every operator is a DataFrame-to-DataFrame
function or a small fitted model whose parameters are themselves a DataFrame, so the
work runs as ordinary Spark jobs and scales with the cluster.

Layout:

* ``sources``    -- declared schemas, table readers.
* ``functions``  -- column expressions: label recoding, row features, densities,
                    probability maps.
* ``operators``  -- relational building blocks: deduplication, profiling, rank tables,
                    range lookups, histograms, splits and evaluation metrics.
* ``models``     -- fitted transforms and estimators (scalers, PCA, naive Bayes,
                    mixtures, kernel densities, forests, clustering, fusion).
* ``streaming``  -- Structured Streaming ingest and rank-table maintenance.
* ``plans``      -- end-to-end jobs over a folder of tables, one function per job.
"""

__version__ = "0.1.0"
