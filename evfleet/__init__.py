"""evfleet: electric-vehicle registration analytics on Apache Spark.

The package lands open-data feed documents, normalizes their cells with
column expressions, validates each load, upserts it by vehicle key into a
Parquet table (all or nothing), and reports on that table.

Subpackages:
    functions  -- Column -> Column cleaners (numbers, vehicle type, points)
    sources    -- readers for landed tables and raw JSON documents, the
                  header resolver, and the snapshot store of the table
    operators  -- generic DataFrame -> DataFrame operators (ranking,
                  cent-exact statistics, graph components, clustering)
    plans      -- the jobs: normalization, loads, history, reports, checks
    streaming  -- Structured Streaming versions of the load and monitors
"""

__all__ = ["schema"]
