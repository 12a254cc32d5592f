"""crashlens: road-crash analytics on Spark DataFrames.

The package loads raw crash tables (units, persons, charges, damages,
endorsements, restrictions), removes exact repeated rows, and answers a
fixed set of questions about fatalities, two-wheelers, demographics,
casualties, alcohol, insured damage and speeding, plus data-quality,
profile, versioning and streaming jobs over the same tables.

Layout:

* ``crashlens.sources``   reading, validating, de-duplicating and writing tables
* ``crashlens.functions`` column expressions (text tests, number parsing)
* ``crashlens.operators`` reusable DataFrame operators (ranking, pair counts,
  latest versions, connected components)
* ``crashlens.plans``     the analyses and jobs, as functions of DataFrames
* ``crashlens.streaming`` Structured Streaming versions of the ingest and
  running-count jobs
* ``crashlens.jobs``      one ``(spark, tables_dir)`` entry point per query
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
