"""orewatch: plant-telemetry analytics for ore-processing equipment on Apache Spark.

The package turns sensor readings, stoppage logs, lab assays, power prices and
per-machine targets into daily KPIs, data-quality findings, downtime reports and
rolling energy series.  Every operator is a lazy DataFrame transformation, so one
job covers any number of machines and days.

Layout:

* ``functions``  -- reusable Column expressions (days, NaN handling, ratios, keys).
* ``sources``    -- reading warehouse tables and parsing raw CSV landing lines.
* ``operators``  -- DataFrame -> DataFrame building blocks (KPIs, quality checks,
  downtime, ordered sequences, statistics, models).
* ``plans``      -- jobs of ``(spark, tables_dir)`` that read tables and run the
  operators, plus the warehouse load and report writers.
* ``streaming``  -- Structured Streaming versions of the telemetry load and checks.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
