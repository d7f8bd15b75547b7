"""bankwright: a Spark-native engine for banks of competition problems.

The package turns crawled wiki pages into keyed problem records with an audit
trail, derives versioned features, freezes year-split training snapshots,
trains and compares difficulty models with MLlib, and assembles exam papers
under time, topic and technique constraints.  Every step is a DataFrame
operator, so the work is planned by Catalyst and runs on the cluster.

Layout:
    functions/  Column-to-Column helpers (keys, text counts, rounding, splits)
    sources/    table readers and writers (Parquet tables, page archive, manifests)
    operators/  DataFrame-to-DataFrame operators grouped by domain
    plans/      end-to-end jobs of the form job(spark, tables_dir, ...)
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
