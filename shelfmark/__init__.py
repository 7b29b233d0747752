"""shelfmark: incremental warehouse maintenance for a lending library, on Spark.

The package keeps an analytical copy of three operational tables (books,
members, rentals) current from their hourly change feeds, models them as a
star schema with a rental mart and type-2 history, types CSV extracts, checks
data quality, and turns stored statistics pages and API payloads into tables.

Layout:

* ``sources``   -- reading feeds, CSV extracts, payload tables; table sinks.
* ``functions`` -- column expressions (calendar arithmetic, digit parsing,
  seeded draws).
* ``operators`` -- DataFrame -> DataFrame building blocks: newest version per
  key, run watermarks, upserts, history, type inference, HTML cards, ids.
* ``plans``     -- the jobs a data team schedules, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` -- Structured Streaming forms of the ingestion jobs.
"""

__all__ = ["functions", "operators", "plans", "session", "sources", "streaming"]
