"""wardlake: hospital-admissions analytics on Apache Spark.

The package cleans raw admission exports into a "silver" table, serves the reporting views, the star schema,
dashboard measures and data-quality checks over it, and turns landed disease-statistics API responses into
per-country snapshots and histories. Everything is expressed with DataFrame and SQL operators so Catalyst
plans it and the work scales out with the cluster.

Layout:
    sources/    readers and writers (raw export, landed API payloads, tables, CSV)
    functions/  column expressions (name cleaning, strict dates, bands, JSON integers)
    operators/  reusable DataFrame transformations (cleaning steps, occupancy, linkage, quantiles)
    plans/      composed jobs: silver loads, warehouse views, reports, measures, quality, disease data
    streaming/  Structured Streaming versions of the incremental jobs
    jobs        one entry point per published query, taking (spark, tables_dir)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
