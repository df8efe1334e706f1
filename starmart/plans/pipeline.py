"""The warehouse jobs: load export files into staging, build the star schema, refresh the marts.

Each job writes its layer as catalog tables and the next job reads those tables back, so a
layer's lineage ends at its files: a lost executor recomputes at most one layer, and a failed
job leaves the previous layer's tables as they were. Every job returns a small report
DataFrame computed from what it wrote.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.plans import checks, marts, star
from starmart.sources.export_records import parse_export_records
from starmart.sources.warehouse import Warehouse, row_counts

STAGING = "staging"
QUARANTINE = "quarantine"
LOADED, QUARANTINED = "loaded", "quarantined"


class MalformedRecordsError(RuntimeError):
    """A strict load met records that do not fit the staging layout; nothing was published."""


def load_rows(parsed: DataFrame) -> DataFrame:
    """Parsed records with their outcome; the raw text is kept only for malformed ones.

    The file name and record number stay beside the staging columns as the row's lineage.
    """
    bad = F.col("reason").isNotNull()
    return parsed.select(
        *S.STAGING_COLUMNS,
        "file_name",
        "record_no",
        F.when(bad, F.col("record")).alias("record"),
        "reason",
        F.when(bad, F.lit(QUARANTINED)).otherwise(F.lit(LOADED)).alias("outcome"),
    )


def _write_load(records: DataFrame, warehouse: Warehouse, observation: Observation | None = None) -> str:
    """Parse every data record once and write all of them, split by outcome, to a fresh snapshot.

    Returns the snapshot folder; `<folder>/outcome=loaded` holds the staging rows and
    `<folder>/outcome=quarantined` the malformed records. Nothing is published yet.
    """
    rows = load_rows(parse_export_records(records))
    if observation is not None:
        rows = rows.observe(
            observation,
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("outcome") == QUARANTINED).alias("malformed"),
        )
    location = warehouse.snapshot_folder(STAGING)
    rows.write.mode("errorifexists").partitionBy("outcome").parquet(location)
    return location


def per_file_report(warehouse: Warehouse, location: str) -> DataFrame:
    """Per file of a written load: loaded and quarantined data records."""
    written = warehouse.spark.read.parquet(location)
    return written.groupBy("file_name").agg(
        F.count_if(F.col("outcome") == LOADED).cast("long").alias("loaded"),
        F.count_if(F.col("outcome") == QUARANTINED).cast("long").alias("quarantined"),
    )


def stage_load(
    records: DataFrame, warehouse: Warehouse, expected: int = checks.EXPECTED_STAGE_ROWS
) -> DataFrame:
    """Strict load of every export file into the staging table.

    Any malformed record fails the whole load with `MalformedRecordsError`, and the staging
    table keeps its previous content: new rows are published only after all were checked.
    Returns the row-count report of the new staging table, counted after it is fully written.
    """
    seen = Observation("stage_load")
    location = _write_load(records, warehouse, seen)
    malformed = seen.get["malformed"]
    if malformed:
        samples = (
            warehouse.spark.read.parquet(f"{location}/outcome={QUARANTINED}")
            .select("file_name", "record_no", "reason")
            .orderBy("file_name", "record_no")
            .limit(5)
            .collect()
        )
        listed = "; ".join(f"{r.file_name} record {r.record_no}: {r.reason}" for r in samples)
        raise MalformedRecordsError(
            f"{malformed} of {seen.get['records']} records are malformed, staging left unchanged ({listed})"
        )
    staging = warehouse.publish(STAGING, S.STAGING, f"{location}/outcome={LOADED}")
    return checks.stage_rowcount_check(staging, expected)


def stage_load_quarantine(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load every export file into staging, setting malformed records aside in quarantine.

    One parse and one write produce both tables. Returns loaded and quarantined records per file.
    """
    location = _write_load(records, warehouse)
    warehouse.publish(STAGING, S.STAGING, f"{location}/outcome={LOADED}")
    warehouse.publish(QUARANTINE, S.QUARANTINE, f"{location}/outcome={QUARANTINED}")
    return per_file_report(warehouse, location)


def star_build(staging: DataFrame, warehouse: Warehouse, null_safe: bool = True) -> DataFrame:
    """Rebuild the six dimensions and the sales fact from staging; returns rows per table."""
    tables = star.build_star(staging, null_safe)
    for name, df in tables.items():
        warehouse.replace(df, name, schema=S.STAR_TABLES[name])
    return row_counts(warehouse.spark, [(name, warehouse.table(name)) for name in tables])


def read_star(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {name: warehouse.table(name) for name in S.STAR_TABLES}


def mart_report(warehouse: Warehouse, names: list[str] | None = None) -> DataFrame:
    """Per mart: rows and revenue total (total_spent for customers), read from the tables."""
    parts = []
    for name in names or list(S.MARTS):
        revenue = S.MARTS[name][2]
        parts.append(
            warehouse.table(name).agg(
                F.count(F.lit(1)).alias("row_count"), F.sum(revenue).cast("double").alias("revenue_total")
            ).select(F.lit(name).alias("mart_name"), "row_count", "revenue_total")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def marts_refresh(star_tables: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Replace the rows of the six marts, each kept with its declared columns and stored sorted.

    All inputs are resolved and all six plans analysed before any mart is touched. A missing
    mart is first created empty with its declared definition; a present one keeps it.
    """
    plans = marts.build_marts(dict(star_tables))
    for df in plans.values():
        df.schema  # analyse now: a missing input fails here, before any mart changes
    for name, (declared, sort_key, _) in S.MARTS.items():
        warehouse.ensure(name, declared, properties={"sort_key": ",".join(sort_key)})
    for name, (_, sort_key, _) in S.MARTS.items():
        warehouse.reload(plans[name], name, sort_by=sort_key)
    return mart_report(warehouse)


def warehouse_refresh(staging: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the star and the marts under their fixed names; returns the rows of all 13 tables.

    Every name leads to a complete version throughout. Versions that an earlier refresh by the
    same `warehouse` object wrote are deleted once all tables have their new one.
    """
    star_build(staging, warehouse)
    marts_refresh(read_star(warehouse), warehouse)
    warehouse.remove_replaced()
    return row_counts(warehouse.spark, [(name, warehouse.table(name)) for name in [*S.STAR_TABLES, *S.MARTS]])


def csv_to_marts(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Export files to staging (quarantining bad records), staging to star, star to marts.

    Each layer is read back from the tables the previous one wrote. Returns the rows written
    per table: staging, quarantine, the seven star tables and the six marts.
    """
    stage_load_quarantine(records, warehouse)
    star_build(warehouse.table(STAGING), warehouse)
    marts_refresh(read_star(warehouse), warehouse)
    names = [STAGING, QUARANTINE, *S.STAR_TABLES, *S.MARTS]
    return row_counts(warehouse.spark, [(name, warehouse.table(name)) for name in names])


def marts_published_check(warehouse: Warehouse, names: list[str] | None = None) -> DataFrame:
    """Per expected mart: whether the table exists and its rows (NULL when absent)."""
    return checks.tables_present(warehouse, names or list(S.MARTS), "mart_name")
