"""salesmart: batch and streaming sales, lake and exchange-rate jobs on Apache Spark.

The package is a set of plain ``DataFrame -> DataFrame`` functions with I/O at the
edges. Callers own the ``SparkSession``, the paths and the run date.

Layout:

* ``sources``   – readers (declared-schema tables, CSV, JSON Lines, the Parquet lake, JDBC)
                  and writers (partitioned lake writes, CSV export, catalog tables).
* ``functions`` – Column expressions: run dates, text normalisation, rate maps, payloads.
* ``operators`` – relational building blocks: joins, the sales report, quality checks,
                  de-duplication, dense ids, forex transforms, sketches.
* ``plans``     – end-to-end jobs that read the source tables and run the operators.
* ``streaming`` – Structured Streaming versions of the ingestion and rate jobs.
* ``generate``  – repeatable synthetic source tables of any size.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
