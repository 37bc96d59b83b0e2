"""Bike-share analytics on Spark.

Monthly trip files become a cleaned, partitioned Parquet lake and a star schema
(``fact_trips``, ``dim_station``, ``dim_date``); live station status records become
watermarked five-minute availability averages; a station ID bridge joins the two
for the dashboard panels, audits and data-quality checks.

Layout:

* ``velolake.sources``   -- readers for the landed tables, archives, feeds and JDBC.
* ``velolake.functions`` -- column expressions (time parsing, labels, JSON codecs).
* ``velolake.operators`` -- DataFrame -> DataFrame transformations.
* ``velolake.plans``     -- runnable queries and jobs taking ``(spark, data_dir)``.
* ``velolake.streaming`` -- the Structured Streaming availability job and its sink.
"""

__version__ = "0.1.0"
