"""Merging a batch of new staging rows into the dimensions and the six marts.

Dimensions and marts are kept as bucketed tables (see `operators.buckets`), so a batch rewrites
only the hash buckets of the keys it touches. The natural-key dimensions keep, beside their
attributes, the date and order id of the row that won the survivor pick, so merging a batch
is the same pick over the kept winners and the batch's rows: the result equals a rebuild over
all rows, and merging a batch twice changes nothing.

Marts are recomputed only for the groups a batch touches: the months, stores and suppliers of
its fact rows, and every product and customer id named anywhere in its rows (a row the fact
drops can still change the dimension row that labels a group). Suppliers whose lines sell a
product whose price the batch changed are touched too, because their average price reads it.
Touched groups are derived from the batch and from the prices before it, which are kept, so a rerun
after a stop recomputes the same groups from the same fact.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schema as S
from starmart.functions import keys as K
from starmart.operators.buckets import BucketedTable
from starmart.operators.likely import mark_likely
from starmart.operators.side_by_side import side_by_side
from starmart.operators.survivor import survivors
from starmart.plans import marts, star
from starmart.plans.incremental import IncrementalFact
from starmart.sources.warehouse import Warehouse, path_exists


class NaturalKeyDimension:
    """A customer, seller or product dimension kept mergeable (winner's date and id kept)."""

    def __init__(self, warehouse: Warehouse, dimension: str):
        self.dimension = dimension
        self.key, self.source, self.attributes = star.NATURAL_KEY_DIMENSIONS[dimension]
        #: Columns of staging rows that the dimension is made from.
        self.columns = [self.source, *self.attributes.values(), "sale_date", "id"]
        self.table = BucketedTable(warehouse.spark, f"{warehouse.folder(dimension)}/state", [self.key])

    def _winners(self, rows: DataFrame) -> DataFrame:
        return survivors(rows, self.source, self.key, self.attributes, keep_order=True)

    def _as_rows(self, winners: DataFrame) -> DataFrame:
        """Kept winners back in staging column names, ready for another pick."""
        return winners.select(
            F.col(self.key).alias(self.source),
            *[F.col(out).alias(src) for out, src in self.attributes.items()],
            "sale_date",
            "id",
        )

    def build(self, staging: DataFrame) -> DataFrame:
        return self.table.create(self._winners(staging))

    def upsert(self, batch: DataFrame, stored: bool = False) -> DataFrame:
        """Insert new ids and re-pick the winner of ids already present; returns the dimension."""
        # Batches often come straight from a parser, so they are read once, unless they are `stored`
        # tables. Each is reduced to one winner per id before it meets the stored rows.
        if not stored:
            batch = self.table.keep(batch.select(*self.columns))
        fresh = self.table.keep(self._winners(batch))
        touched = fresh.select(self.key)
        stored = self.table.read_buckets(touched).join(touched, self.key, "left_semi")
        candidates = self._as_rows(stored).unionByName(self._as_rows(fresh))
        return self.table.merge(touched, self._winners(candidates))

    def read(self) -> DataFrame:
        """The dimension with its declared columns."""
        return self.table.read().select(self.key, *self.attributes)


class TupleDimension:
    """A store or supplier dimension: distinct named tuples keyed by their tuple hash."""

    def __init__(self, warehouse: Warehouse, dimension: str):
        self.dimension = dimension
        self.key = "store_key" if dimension == "dim_store" else "supplier_key"
        self.table = BucketedTable(warehouse.spark, f"{warehouse.folder(dimension)}/state", [self.key])

    def _tuples(self, staging: DataFrame) -> DataFrame:
        return star.dim_store(staging) if self.dimension == "dim_store" else star.dim_supplier(staging)

    def build(self, staging: DataFrame) -> DataFrame:
        return self.table.create(self._tuples(staging))

    def upsert(self, batch: DataFrame, stored: bool = False) -> DataFrame:
        """Insert tuples not seen before; a key's tuple never changes, so nothing is updated."""
        fresh = self.table.keep(self._tuples(batch))
        touched = fresh.select(self.key)
        stored = self.table.read_buckets(touched).join(touched, self.key, "left_semi")
        return self.table.merge(touched, stored.unionByName(fresh).distinct())

    def read(self) -> DataFrame:
        return self.table.read()


def dimension_state(warehouse: Warehouse, dimension: str):
    if dimension in star.NATURAL_KEY_DIMENSIONS:
        return NaturalKeyDimension(warehouse, dimension)
    return TupleDimension(warehouse, dimension)


# The key of every mart's groups.
MART_KEYS = {
    "mart_sales_by_products": ["product_id"],
    "mart_sales_by_customers": ["customer_id"],
    "mart_sales_by_time": ["year", "month"],
    "mart_sales_by_stores": ["store_key"],
    "mart_sales_by_suppliers": ["supplier_key"],
    "mart_product_quality": ["product_id"],
}
MERGED_DIMENSIONS = ("dim_customer", "dim_product", "dim_store", "dim_supplier")


def _semi_join(rows: DataFrame, keys: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows whose key is among `keys`, NULL matching NULL."""
    left, right = rows.alias("r"), keys.select(*columns).distinct().alias("k")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) for c in columns]
    return left.join(right, cond, "left_semi")


def rows_of_groups(rows: DataFrame, groups: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """All `rows` of `groups`, and those of few others, told without moving any row.

    `columns` gives each key column of `groups` as an expression over `rows`. Once the rows are
    aggregated, a join with `groups` drops the others.
    """
    key_hash = lambda key: F.xxhash64(*key, *[c.isNull() for c in key])
    wanted = groups.select(key_hash([F.col(c) for c in columns]).alias("_wanted"))
    return mark_likely(rows, key_hash(list(columns.values())), wanted, "_likely").where("_likely").drop("_likely")


def batch_id_of(records: DataFrame) -> str:
    """Repeatable id of the set of export files in `records`, whatever their order.

    The distinct names are counted and their 64-bit hashes summed exactly in one distributed
    aggregate, so no list of names passes through the driver.
    """
    names = records.select("file_name").distinct()
    row = names.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("file_name").cast("decimal(38,0)")).alias("h"),
    ).first()
    digest = hashlib.sha256(f"{row.n}:{row.h}".encode("utf-8")).hexdigest()
    return f"m{digest[:20]}"


class IncrementalMarts:
    """The six marts, the star tables they read and a log of merged batches."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark: SparkSession = warehouse.spark
        self.fact = IncrementalFact(warehouse)
        self.dims = {d: dimension_state(warehouse, d) for d in MERGED_DIMENSIONS}
        self.marts = {
            name: BucketedTable(self.spark, f"{warehouse.folder(name)}/state", keys)
            for name, keys in MART_KEYS.items()
        }
        self.log_path = f"{warehouse.folder('mart_merges')}/log"

    def _star(self) -> dict[str, DataFrame]:
        out = {d: state.read() for d, state in self.dims.items()}
        out["fact_sales"] = self.fact.read()
        return out

    def build(self, staging: DataFrame) -> DataFrame:
        """Full build from a staging table: star tables, then all six marts."""
        side_by_side([*[partial(state.build, staging) for state in self.dims.values()], partial(self.fact.start, staging)])
        built = marts.build_marts(self._star())
        side_by_side([partial(table.create, built[name]) for name, table in self.marts.items()])
        return self.report()

    def was_merged(self, bid: str) -> bool:
        if not path_exists(self.spark, self.log_path):
            return False
        log = self.spark.read.schema("batch string").parquet(self.log_path)
        return not log.where(F.col("batch") == bid).isEmpty()

    def merge(self, records: DataFrame, batch: DataFrame) -> DataFrame:
        """Merge the well-formed staging rows `batch` of the export files in raw `records`.

        Appends the batch's fact rows (once per file), merges the dimensions, then recomputes
        and replaces only the touched groups of each mart. A batch merged before is skipped.
        """
        bid = batch_id_of(records)
        if not self.was_merged(bid):
            self.fact.append_files(records)
            self._update(bid, batch)
        return self.report()

    def merge_rows(self, bid: str, batch: DataFrame) -> None:
        """Merge staging rows that come from no file; `bid` names them, and is merged only once."""
        if not self.was_merged(bid):
            self.fact.append_rows(bid, batch)
            self._update(bid, batch)

    def is_built(self) -> bool:
        return all(path_exists(self.spark, f"{table.path}/index") for table in self.marts.values())

    def _prices_before(self, bid: str) -> DataFrame:
        """Product prices from before the batch, kept so that a repeated merge still knows them."""
        prices = self.dims["dim_product"].read().select("product_id", F.col("price").alias("before"))
        kept = f"{self.warehouse.folder('mart_merges')}/batches/{bid}-prices"
        # The marker tells a whole copy from one that a stop cut short; only then are dimensions changed.
        if not path_exists(self.spark, f"{kept}/_SUCCESS"):
            prices.write.mode("overwrite").parquet(kept)
        return self.spark.read.schema(prices.schema).parquet(kept)

    def _update(self, bid: str, batch: DataFrame) -> None:
        """Merge a batch whose fact rows are in place into the dimensions and marts, and log it."""
        # Parsing is most of a merge's work, so the four dimensions and the groups read its result.
        parsed = f"{self.warehouse.folder('mart_merges')}/batches/{uuid.uuid4().hex}"
        batch.write.parquet(parsed)
        batch = self.spark.read.schema(batch.schema).parquet(parsed)
        before = self._prices_before(bid)
        side_by_side([partial(state.upsert, batch, stored=True) for state in self.dims.values()])
        after = self.dims["dim_product"].read().select("product_id", "price")
        repriced = after.join(before, "product_id", "left").where(~F.col("price").eqNullSafe(F.col("before")))
        batch_fact = star.fact_sales(batch)
        product_ids = batch.select(F.col("sale_product_id").alias("product_id")).where(
            F.col("product_id").isNotNull()
        )
        fact = self.fact.read()
        sold = rows_of_groups(fact, repriced, {"product_id": F.col("product_id")}).select("product_id", "supplier_key").distinct()
        touched = {
            "mart_sales_by_products": batch_fact.select("product_id").unionByName(product_ids),
            "mart_sales_by_customers": batch_fact.select("customer_id").unionByName(
                batch.select(F.col("sale_customer_id").alias("customer_id")).where(F.col("customer_id").isNotNull())
            ),
            "mart_sales_by_time": batch_fact.select(
                K.year_of_key("date_key").alias("year"), K.month_of_key("date_key").alias("month")
            ),
            "mart_sales_by_stores": batch_fact.select("store_key"),
            "mart_sales_by_suppliers": batch_fact.select("supplier_key").unionByName(
                _semi_join(sold, repriced, ["product_id"]).select("supplier_key")
            ),
        }
        touched["mart_product_quality"] = touched["mart_sales_by_products"]
        dims = {d: state.read() for d, state in self.dims.items()}
        date_parts = {"year": K.year_of_key("date_key"), "month": K.month_of_key("date_key")}

        def recompute(name: str) -> None:
            table, keys = self.marts[name], MART_KEYS[name]
            groups = table.keep(touched[name].distinct())
            scoped = rows_of_groups(fact, groups, {k: date_parts.get(k, F.col(k)) for k in keys})
            rows = marts.build_mart({**dims, "fact_sales": scoped}, name)
            table.merge(groups, _semi_join(rows, groups, keys))

        side_by_side([partial(recompute, name) for name in self.marts])
        self.spark.createDataFrame([(bid,)], "batch string").write.mode("append").parquet(self.log_path)

    def read(self, name: str) -> DataFrame:
        declared = S.MARTS[name][0]
        return self.marts[name].read().select(*declared.names)

    def report(self) -> DataFrame:
        """Per mart: rows and revenue total, as a full refresh reports them."""
        parts = []
        for name in S.MARTS:
            revenue = S.MARTS[name][2]
            parts.append(
                self.read(name)
                .agg(F.count(F.lit(1)).alias("row_count"), F.sum(revenue).cast("double").alias("revenue_total"))
                .select(F.lit(name).alias("mart_name"), "row_count", "revenue_total")
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

