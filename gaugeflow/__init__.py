"""River-gauge and catchment-hydrology analytics on Spark.

The package turns raw gauge files and basin weather and flow records into
tables: cleaned readings, calendar-exact lag features, per-station models and
forecasts, model-ready basin series and training samples, and the standard
hydrological scores of model runs. Every job is a DataFrame plan; data never
passes through the Spark driver.

Sub-packages:

* ``functions`` -- column expressions (parsing, slugs, dates, unit conversion).
* ``sources``   -- readers and writers: gauge lines and files, archives, basin
  tables, catalog tables.
* ``operators`` -- DataFrame-to-DataFrame building blocks (lags, as-of lookup,
  scaling, samples, metrics, quality reports, grouped regressions).
* ``plans``     -- end-to-end jobs that read the stored tables and produce
  the published results.
* ``streaming`` -- Structured Streaming versions of the ingest and metric jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
