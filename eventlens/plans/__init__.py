"""Jobs and reports, organised into one package per feed.

Each module has up to three layers:

* DataFrame transformations, which contain the business logic;
* ``start_*(run, source, ...)`` and ``run_*(spark, source, output, ...)``: streaming and batch jobs
  that read a source and write tables;
* queries, ``name(spark, data_dir)``, which read a directory of stored feeds and return the result.

Each query has a ``.sql`` file of the same name with the equivalent plain SQL.
"""
