"""tallyspark: tidy published statistical reports into searchable views, on Spark.

The library turns decoded spreadsheet cells and decoded report pages into
tidy tables ("views"), stores those views as snapshots, and serves keyword
searches and summaries over them.  Every job is a chain of DataFrame
operations, so the same code runs on a laptop and on a cluster.

Layout:

* ``functions``  column expressions (rounding, number parsing, title case, ...)
* ``sources``    table readers, workbook and report decoders, snapshot storage
* ``operators``  DataFrame -> DataFrame building blocks (fill-down, blocks,
                 shares, ranks, summaries, table flattening, extraction)
* ``plans``      the named jobs built from the operators
* ``streaming``  Structured Streaming versions of the ingest and serve jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
