"""lakeloom: Spark jobs that turn raw logs, nested documents, text and market data
into queryable tables and models.

Layout:

* ``sources``   – readers for Parquet, CSV, JSON, text, object listings and JDBC.
* ``sinks``     – table writers (overwrite, append, clustered, checked, JDBC).
* ``functions`` – Column expressions (log header parsing, activity rules,
  tokenisers, number parsing, option calendar and price features).
* ``operators`` – DataFrame → DataFrame building blocks (top-k, profiles,
  rolling windows, nested flattening, wide-column cells, lake diffs, ML).
* ``plans``     – end-to-end jobs; each public ``*_query(spark, base_dir)``
  reads the input tables under ``base_dir`` and returns a DataFrame.
* ``streaming`` – incremental versions of the log and wall-post jobs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
