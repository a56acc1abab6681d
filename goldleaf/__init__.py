"""goldleaf: a retail sales warehouse built on Spark.

Raw CRM and ERP extracts are loaded as typed bronze tables, cleansed into
silver tables, shaped into a star schema (two dimensions and one fact) and
analysed with reports, rankings, trends, segments and data-quality checks.

Layout:

* ``goldleaf.functions`` - column expressions (decoders, date arithmetic,
  amount repair, label bands).
* ``goldleaf.operators`` - DataFrame operators (keep-latest, validity
  rebuild, distributed surrogate keys, size-checked joins, top-k, checks).
* ``goldleaf.sources`` - schemas, extract readers and the layered store.
* ``goldleaf.plans`` - the warehouse itself: silver, star schema,
  analyses, reports, checks, profiling and the load jobs.
* ``goldleaf.streaming`` - incremental processing of the order-line feed.
* ``goldleaf.jobs`` - runnable entry points taking ``(spark, source_dir)``.
"""

__version__ = "0.4.0"
