"""frayscope: a conflict-event and economic-indicator panel on Spark.

The library ingests a geolocated event log and a long export of economic
indicators, normalizes country codes, builds a country-by-month panel, places
events in first-level administrative regions with a point-in-polygon join,
and trains, scores and explains a regression model of monthly event counts.

Every job is a DataFrame (or MLlib) plan, so Catalyst prunes columns, pushes
filters into the Parquet scan and picks join strategies; only small, bounded
values (measure names, fitted statistics, fitted models) reach the driver.

Layout:

* ``functions``  column expressions (codes, dates, text, geometry)
* ``sources``    readers and writers (Parquet tables, CSV, xz archives,
  GeoJSON boundaries, the stored panel)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs over a data folder, one per named query
* ``streaming``  Structured Streaming versions of the ingest and count jobs
"""

__version__ = "0.1.0"
