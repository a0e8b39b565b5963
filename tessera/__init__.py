"""tessera: predictive analytics and retrieval on large tables, written on Spark.

The package is organised by role:

* ``tessera.sources``   – reading tables and files, versioned table and model storage, merges, ingest
* ``tessera.functions`` – reusable column expressions (hash buckets, templates, geometry, parsing)
* ``tessera.operators`` – DataFrame-to-DataFrame operators per domain (web, trips, sports, customers,
  semantic metrics, models, vectors, retrieval, inference)
* ``tessera.plans``     – ready-made jobs that read a folder of tables and return a result DataFrame
* ``tessera.streaming`` – Structured Streaming jobs that keep stored tables up to date
"""

__version__ = "0.1.0"
