"""ordermill: decision-support analytics on order and supply-chain data, built on Spark.

The library covers the whole chain a data team runs over pipe-terminated table dumps:

* ``sources``   - list dump folders, read their lines, load typed tables from Parquet.
* ``functions`` - column expressions: field splitting, exact typed parsing, CSV quoting.
* ``operators`` - reusable relational building blocks (size-checked joins, null-aware
  anti joins, ordered line numbering, parameter binding).
* ``plans``     - the jobs: dump profiling, conversion to CSV, typed loading, validation,
  export, compaction, verification and the twenty-two business reports.
* ``streaming`` - continuous conversion and loading of dump files as they arrive.

Every job is a DataFrame plan; Catalyst chooses the physical strategy.
"""

__all__ = ["schemas"]
