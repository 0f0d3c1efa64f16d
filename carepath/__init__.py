"""carepath: clinical and financial reporting jobs on Apache Spark.

Every report is a function from input DataFrames to a lazy DataFrame, built only
from Spark's built-in relational operators so that Catalyst can push filters
into the Parquet scans, prune columns, and plan partial aggregation and joins.

Layout:

* ``sources``   – reading the extract tables, declared schemas, validated loads
                   and the writers that publish results.
* ``functions`` – column expressions: text normalisation, calendar helpers,
                   ordered keyword coding.
* ``operators`` – domain-neutral building blocks: current-version selection,
                   interval and calendar joins, grouping-set metrics, ranking.
* ``plans``     – the reports themselves, one module per subject area.
* ``streaming`` – incremental versions of the loads and current-state tables
                   on Structured Streaming.
"""

__version__ = "0.1.0"
