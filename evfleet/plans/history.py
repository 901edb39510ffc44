"""Set-based history of the registration table across feed documents.

Whether a document is accepted depends only on its own entries, so the
effect of replaying every document in fetch order can be computed in one
pass instead of one load after another: each vehicle key's versions are the
stored row followed by its kept entry in every accepted document, in fetch
order. A window over each key's versions (at most one per document, so a
key's window is bounded by the number of documents, however many entries
the key has) gives the previous version, which classifies every change and
bounds every validity interval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evfleet.functions.time import utc_wall_clock
from evfleet.plans.feed import checked_entries, document_totals, latest_entries
from evfleet.plans.reports import IN_STATE
from evfleet.schema import BEV, RECORD_COLUMNS, TABLE_COLUMNS, UPDATE_COLUMNS
from evfleet.sources.tables import fresh_dir, read_table


def document_status(feed_files: DataFrame, kept: DataFrame) -> DataFrame:
    """Per document: file_id, fetched_at, entries, violations, accepted.

    ``kept`` is ``latest_entries`` output (of all documents). Documents
    without entries are accepted with zero entries.
    """
    stats = document_totals(kept)
    return (
        feed_files.select("file_id", "fetched_at")
        .join(stats, "file_id", "left")
        .select(
            "file_id",
            "fetched_at",
            F.coalesce("entries", F.lit(0)).cast("long").alias("entries"),
            F.coalesce("violations", F.lit(0)).cast("long").alias("violations"),
            (F.coalesce("violations", F.lit(0)) == 0).alias("accepted"),
        )
    )


def accepted_kept_entries(feed_files: DataFrame, kept: DataFrame) -> DataFrame:
    """The kept entries of accepted documents, with their fetched_at.

    The per-document status is computed from the same aggregate as
    ``kept``, so Spark reuses its shuffle; the status table has one row per
    document and is broadcast while its size estimate is small.
    """
    status = document_status(feed_files, kept).filter("accepted")
    return kept.join(status.select("file_id", "fetched_at"), "file_id")


def key_versions(
    registrations: DataFrame, kept: DataFrame, columns: Sequence[str] = UPDATE_COLUMNS
) -> DataFrame:
    """Every version of every non-NULL key, with the previous version.

    Columns: dol_vehicle_id, seq_ts, file_id (NULL for the stored row),
    fetched_at, ``columns`` (by default the 16 update columns), created_at
    (stored rows), and ``prev`` (a struct of the previous version's values of
    these columns, NULL for the first version). Versions order as: stored row first, then documents by
    fetched_at, then file_id.
    """
    stored = registrations.filter(F.col("dol_vehicle_id").isNotNull()).select(
        "dol_vehicle_id",
        F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("long").alias("file_id"),
        *columns,
        "id",
        "created_at",
    )
    loaded = kept.filter(F.col("dol_vehicle_id").isNotNull()).select(
        "dol_vehicle_id",
        F.lit(1).alias("_src"),
        "fetched_at",
        "file_id",
        *columns,
        F.lit(None).cast("long").alias("id"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
    )
    w = Window.partitionBy("dol_vehicle_id").orderBy("_src", "fetched_at", "file_id")
    values = F.struct(*[F.col(c) for c in columns])
    return stored.unionByName(loaded).select(
        "*",
        F.lag(values).over(w).alias("prev"),
        F.row_number().over(w).alias("_version"),
    )


def _changed_fields(prev: Column) -> Column:
    diffs = F.array(
        *[F.when(~prev[c].eqNullSafe(F.col(c)), F.lit(c)) for c in UPDATE_COLUMNS]
    )
    return F.array_sort(F.filter(diffs, lambda x: x.isNotNull()))


def change_log(registrations: DataFrame, kept: DataFrame) -> DataFrame:
    """new / changed / same for every key of every accepted document."""
    versions = key_versions(registrations, kept).filter(F.col("_src") == 1)
    fields = _changed_fields(F.col("prev"))
    change = (
        F.when(F.col("prev").isNull(), "new").when(F.size(fields) > 0, "changed").otherwise("same")
    )
    return versions.select(
        "file_id",
        "dol_vehicle_id",
        change.alias("change"),
        F.when(change == "changed", fields)
        .otherwise(F.array().cast("array<string>"))
        .alias("changed_fields"),
    )


def _feed(spark: SparkSession, root: str, columns: Sequence[str] = UPDATE_COLUMNS):
    files = read_table(spark, root, "feed_files")
    rows = read_table(spark, root, "feed_rows")
    reg = read_table(spark, root, "registrations")
    return files, latest_entries(checked_entries(files, rows), columns=columns), reg


def vehicle_change_log_at(spark: SparkSession, root: str) -> DataFrame:
    files, kept, reg = _feed(spark, root)
    return change_log(reg, accepted_kept_entries(files, kept))


def registration_history(registrations: DataFrame, kept: DataFrame) -> DataFrame:
    """Every version of each keyed vehicle with its validity interval.

    The stored row starts at its created_at; each new or changed value
    set in an accepted document starts at that document's fetch time
    (UTC wall clock). A version ends where the key's next one starts.
    """
    versions = key_versions(registrations, kept)
    fields = _changed_fields(F.col("prev"))
    starts = versions.filter(
        (F.col("_src") == 0) | F.col("prev").isNull() | (F.size(fields) > 0)
    ).select(
        "dol_vehicle_id",
        F.when(F.col("_src") == 0, F.col("created_at"))
        .otherwise(utc_wall_clock(F.col("fetched_at")))
        .alias("valid_from"),
        "file_id",
        "_src",
        "fetched_at",
        *UPDATE_COLUMNS,
    )
    w = Window.partitionBy("dol_vehicle_id").orderBy("_src", "fetched_at", "file_id")
    return starts.select(
        "dol_vehicle_id",
        "valid_from",
        F.lead("valid_from").over(w).alias("valid_to"),
        "file_id",
        *UPDATE_COLUMNS,
    )


def registration_history_at(spark: SparkSession, root: str) -> DataFrame:
    files, kept, reg = _feed(spark, root)
    return registration_history(reg, accepted_kept_entries(files, kept))


def load_summary(feed_files: DataFrame, all_kept: DataFrame, registrations: DataFrame) -> DataFrame:
    """Per document in fetch order: entries, violations, accepted, inserted, updated."""
    status = document_status(feed_files, all_kept)
    kept = accepted_kept_entries(feed_files, all_kept)
    versions = key_versions(registrations, kept).filter(F.col("_src") == 1)
    keyed = versions.groupBy("file_id").agg(
        F.count(F.when(F.col("prev").isNull(), 1)).alias("new_keys"),
        F.count(F.when(F.col("prev").isNotNull(), 1)).alias("updated"),
    )
    keyless = (
        kept.filter(F.col("dol_vehicle_id").isNull()).groupBy("file_id").agg(F.count(F.lit(1)).alias("keyless"))
    )
    return (
        status.join(keyed, "file_id", "left")
        .join(keyless, "file_id", "left")
        .select(
            "file_id",
            "entries",
            "violations",
            "accepted",
            (F.coalesce("new_keys", F.lit(0)) + F.coalesce("keyless", F.lit(0))).cast("long").alias("inserted"),
            F.coalesce("updated", F.lit(0)).cast("long").alias("updated"),
        )
    )


def load_summary_per_file_at(spark: SparkSession, root: str) -> DataFrame:
    files, kept, reg = _feed(spark, root)
    # kept feeds three branches of the plan: compute it once
    return load_summary(files, kept.checkpoint(), reg)


def replayed_table(registrations: DataFrame, kept: DataFrame, feed_files: DataFrame) -> DataFrame:
    """The table after applying every accepted document, in one pass.

    Each key takes the values of its last version and keeps its stored id
    and created_at, else gets the fetch time of its first accepted document.
    New ids exceed every stored id: documents are numbered in fetch order
    by a running total of their entry positions (a window over the small
    per-document table only), and an entry's id is its document's offset
    plus its first position.
    """
    versions = key_versions(registrations, kept)
    last = versions.groupBy("dol_vehicle_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in UPDATE_COLUMNS]), F.col("_version")).alias("v"),
        F.max("id").alias("id"),
        F.max("created_at").alias("stored_created_at"),
        F.min_by(F.struct("fetched_at", "file_id"), F.struct("fetched_at", "file_id")).alias("first"),
    )
    base = registrations.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    sizes = kept.groupBy("file_id").agg((F.max("ord") + 1).alias("span"))
    docs = feed_files.select("file_id", "fetched_at").join(sizes, "file_id")
    order = Window.orderBy("fetched_at", "file_id")
    offsets = docs.select(
        "file_id",
        (F.lit(base) + F.coalesce(F.sum("span").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("offset"),
    )
    first_ord = kept.filter(F.col("dol_vehicle_id").isNotNull()).select(
        F.col("dol_vehicle_id").alias("k"), F.col("file_id").alias("f"), "first_ord"
    )
    keyed = (
        last.join(first_ord, (F.col("k") == F.col("dol_vehicle_id")) & (F.col("f") == F.col("first.file_id")), "left")
        .join(offsets, F.col("file_id") == F.col("f"), "left")
        .select(
            F.coalesce(F.col("id"), F.col("offset") + 1 + F.col("first_ord")).alias("id"),
            "dol_vehicle_id",
            *[F.col("v")[c].alias(c) for c in UPDATE_COLUMNS],
            F.coalesce(F.col("stored_created_at"), utc_wall_clock(F.col("first.fetched_at"))).alias("created_at"),
        )
    )
    stored_null = registrations.filter(F.col("dol_vehicle_id").isNull()).select(*TABLE_COLUMNS)
    new_null = kept.filter(F.col("dol_vehicle_id").isNull()).join(offsets, "file_id").select(
        (F.col("offset") + 1 + F.col("ord")).alias("id"),
        *[F.col(c) for c in RECORD_COLUMNS],
        utc_wall_clock(F.col("fetched_at")).alias("created_at"),
    )
    return keyed.select(*TABLE_COLUMNS).unionByName(stored_null).unionByName(new_null)


def replayed_table_at(spark: SparkSession, root: str) -> DataFrame:
    files, kept, reg = _feed(spark, root)
    # the accepted entries feed four branches of the plan: compute them once
    return replayed_table(reg, accepted_kept_entries(files, kept).checkpoint(), files)


def county_churn(registrations: DataFrame, kept: DataFrame) -> DataFrame:
    """Vehicles moving between counties, per fetch day of the moving document.

    A move is a version of a keyed vehicle whose county differs from its
    previous version's (NULL county shown as 'Unknown'). Each move counts
    once out of the old county and once into the new one, on the UTC day
    the document was fetched.
    """
    versions = key_versions(registrations, kept, ["county"]).filter(
        (F.col("_src") == 1)
        & F.col("prev").isNotNull()
        & ~F.col("prev")["county"].eqNullSafe(F.col("county"))
    )
    day = F.to_date(utc_wall_clock(F.col("fetched_at"))).alias("fetch_day")
    sides = F.array(
        F.struct(F.coalesce(F.col("prev")["county"], F.lit("Unknown")).alias("county"), F.lit(0).alias("moved_in")),
        F.struct(F.coalesce(F.col("county"), F.lit("Unknown")).alias("county"), F.lit(1).alias("moved_in")),
    )
    moves = versions.select(day, F.inline(sides))
    return moves.groupBy("fetch_day", "county").agg(
        F.sum("moved_in").cast("long").alias("moved_in"),
        F.sum(1 - F.col("moved_in")).cast("long").alias("moved_out"),
    )


def county_churn_at(spark: SparkSession, root: str) -> DataFrame:
    files, kept, reg = _feed(spark, root, ["county"])
    return county_churn(reg, accepted_kept_entries(files, kept))


#: What a vehicle's place in the monthly fleets depends on.
FLEET_COLUMNS = ("state", "county", "ev_type")


def county_fleet_by_month(registrations: DataFrame, kept: DataFrame, feed_files: DataFrame, state: str = IN_STATE) -> DataFrame:
    """In-state vehicles per county at the end of every month, and the change since the month before.

    Months run from the first to the last fetch (UTC), none left out. Every
    version of a vehicle adds one to its own county from its month on and takes
    one from the county of the version before; both cancel unless the vehicle
    moved or changed its type. Rows without a vehicle key only add. Summing these
    steps along the calendar gives each month without a copy of the table.
    NULL counties count as 'Unknown'. ``kept`` holds the accepted entries.
    """
    span = feed_files.agg(*(f(F.trunc(utc_wall_clock(F.col("fetched_at")), "month")) for f in (F.min, F.max))).first()
    first, last = map(F.lit, span)
    label = list(FLEET_COLUMNS)
    versions = key_versions(registrations, kept, label)
    keyless = registrations.select(F.lit(None).cast("timestamp").alias("fetched_at"), "dol_vehicle_id", *label).unionByName(
        kept.select("fetched_at", "dol_vehicle_id", *label)
    )

    def step(values: Column | None, by: int) -> Column:
        own = [F.col(c) if values is None else values[c] for c in label]
        return F.struct(*(c.alias(name) for name, c in zip(label, own)), F.lit(by).alias("by"))

    month = F.coalesce(F.trunc(utc_wall_clock(F.col("fetched_at")), "month"), first.cast("date")).alias("month")
    moved = F.col("prev").isNull() | ~F.struct(*label).eqNullSafe(F.struct(*(F.col("prev")[c].alias(c) for c in label)))
    both = F.when(F.col("prev").isNull(), F.array(step(None, 1))).otherwise(F.array(step(None, 1), step(F.col("prev"), -1)))
    steps = versions.filter(moved).select(month, F.inline(both)).unionByName(
        keyless.filter("dol_vehicle_id IS NULL").select(month, *label, F.lit(1).alias("by"))
    )
    electric = F.when(F.col("ev_type") == BEV, F.col("by")).otherwise(0)
    changes = (
        steps.filter(F.col("state") == state)
        .groupBy(F.coalesce("county", F.lit("Unknown")).alias("county"), "month")
        .agg(F.sum("by").alias("by"), F.sum(electric).alias("electric"))
    )
    calendar = F.explode(F.sequence(first.cast("date"), last.cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    grid = changes.select("county").distinct().select("county", calendar).join(changes, ["county", "month"], "left")
    county = Window.partitionBy("county")
    so_far = county.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = grid.select(
        "month",
        "county",
        F.coalesce(F.sum("by").over(so_far), F.lit(0)).alias("vehicles"),
        F.coalesce(F.sum("electric").over(so_far), F.lit(0)).alias("battery_electric"),
        F.when(F.col("month") > first, F.coalesce("by", F.lit(0))).alias("change"),
    )
    return counted.withColumn("_most", F.max("vehicles").over(county)).filter("_most > 0").drop("_most")


def county_fleet_by_month_at(spark: SparkSession, root: str) -> DataFrame:
    files, kept, reg = _feed(spark, root, FLEET_COLUMNS)
    # the kept entries feed three branches of the plan: compute them once
    path = fresh_dir(spark, "fleet-entries")
    kept.write.parquet(path)
    kept = spark.read.schema(kept.schema).parquet(path)
    return county_fleet_by_month(reg, accepted_kept_entries(files, kept), files)
