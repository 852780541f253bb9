"""kassa: bank-transaction analytics on Apache Spark.

The package turns bank CSV exports into a categorised ledger and reports on it:

* ``kassa.sources``   read exports (CSV files, semicolon exports with a preamble,
                      or the same lines already stored as tables) and route deliveries.
* ``kassa.functions`` column expressions: European amounts, dates, euro text.
* ``kassa.operators`` rule cascade, budget groups, dense ids, data checks.
* ``kassa.plans``     the ledger build and every report, as DataFrame -> DataFrame.
* ``kassa.streaming`` the same loads and reports fed continuously by arriving files.
* ``kassa.jobs``      one function per named job, taking ``(spark, data_dir)``;
                      ``python -m kassa JOB DATA_DIR`` runs one from the shell.

Every step is a lazy DataFrame transformation built from Spark's own functions,
so one account and a million accounts run through the same plan.
"""

__version__ = "0.1.0"
