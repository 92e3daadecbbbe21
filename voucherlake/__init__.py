"""voucherlake: voucher targeting and campaign analytics on Apache Spark.

Mobile browsing ("probe") records are matched against store campaigns by
location, age band, visited domain and category; at most one voucher is
granted per record and appended to a voucher log. A daily job ranks the
domains of each category by vouchers and keeps the leaders in a keyed,
versioned Parquet table with snapshot, incremental and as-of reads.

Everything is expressed with DataFrame operations so that Catalyst can
prune, push down and plan the joins; no Python UDF runs in a hot path.

Sub-packages:

* ``functions``  column expressions (distance, null handling, parsing, JSON)
* ``sources``    readers and writers (Parquet tables, CSV, JSON topics, JDBC)
* ``operators``  reusable DataFrame -> DataFrame operators
* ``plans``      the named jobs, each a function of (spark, table_root)
* ``streaming``  Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"
