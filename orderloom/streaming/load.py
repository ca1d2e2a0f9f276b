"""Stream all three feeds into tables that maintain key uniqueness and referential integrity after every batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    nvl,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DataType, StructType

from orderloom.operators.dedup import keep_first, keep_last
from orderloom.operators.frames import all_not_null, union_all
from orderloom.operators.joins import (
    drop_orphans,
    flag_present,
    in_range_of,
    lookup,
    find_orphans,
)
from orderloom.operators.spread import spread_join
from orderloom.plans import cleaning
from orderloom.schema import (
    CUSTOMERS,
    FLAG,
    ID,
    ORDER_ITEMS,
    ORDERS,
    POSITION,
    TABLES,
    TEXT,
    Frames,
    Table,
    struct_of,
)
from orderloom.session import run_concurrently
from orderloom.sources.files import OwnedFolder
from orderloom.sources.scratch import materialize, materialize_summary, scratch_folder
from orderloom.streaming.job import StreamJob
from orderloom.streaming.tables import StreamTable, build_batch_key_filter

# Larger key sets are not broadcast, so filtering by key would cost more than scanning the whole key range.
MAX_KEYS_BY_NAME = 1_000_000


class ReferenceLoad(StreamJob):
    """Incrementally maintain tables equivalent to a batch load of all records so far. Takes the three raw streams.

    Records are parsed once and logged. A state table tracks each key's current record and whether it
    is ``loaded``. A micro-batch updates the state of the keys it contains, and of the children of any
    parent it adds or removes. A child therefore waits indefinitely for its parent, and is removed again
    if an earlier record displaces that parent. An order item exists only in the log until its order is
    first loaded. Invalid records are written to ``quarantine`` as JSON.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)

        def table(
            name: str, spec: Table, combine=lambda df: df, **extra_fields: DataType
        ) -> StreamTable:
            return StreamTable(
                spark,
                f"{folder}/{name}",
                StructType([*spec.schema, *struct_of(**extra_fields)]),
                combine,
            )

        self.records = {
            CUSTOMERS: table("customer_records", CUSTOMERS, src_pos=ID, email_key=TEXT),
            ORDERS: table(
                "order_records", ORDERS, src_pos=ID, record=TEXT, reason=TEXT
            ),
            ORDER_ITEMS: table("line_records", ORDER_ITEMS, record=TEXT, reason=TEXT),
        }
        # ``replaces`` flags a state that supersedes a loaded one. ``moved`` flags a parent that was added or removed.
        self.states = {
            spec: table(
                spec.name,
                spec,
                partial(_get_latest_states, spec),
                loaded=FLAG,
                replaces=FLAG,
                batch=ID,
                **flags,
            )
            for spec, flags in (
                (CUSTOMERS, {"moved": FLAG}),
                (ORDERS, {"moved": FLAG}),
                (ORDER_ITEMS, {}),
            )
        }
        self.quarantine = StreamTable(
            spark,
            f"{folder}/quarantine",
            struct_of(feed=TEXT, record=TEXT, reason=TEXT),
        )

    def transform(self, *feeds: DataFrame) -> DataFrame:
        customers, orders, items = (
            feed.select(struct("*").alias(spec.name))
            for spec, feed in zip(TABLES, feeds)
        )
        return customers.unionByName(orders, allowMissingColumns=True).unionByName(
            items, allowMissingColumns=True
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        raw = Frames(
            *(
                batch.filter(col(spec.name).isNotNull()).select(f"{spec.name}.*")
                for spec in TABLES
            )
        )
        with scratch_folder(self.spark, "batch") as scratch:
            # Micro-batches have no predicate pushdown: every read scans all three feeds, so read each feed only once.
            writes = [
                partial(materialize, raw.customers, "customers", scratch),
                partial(
                    self.records[ORDERS].add,
                    batch_id,
                    _with_rejected_record_json(cleaning.validate_orders(raw.orders)),
                ),
                partial(
                    self.records[ORDER_ITEMS].add,
                    batch_id,
                    _with_rejected_record_json(
                        cleaning.validate_order_items(raw.order_items)
                    ),
                ),
            ]
            incoming = Frames(*run_concurrently(self.spark, writes))
            write_quarantine = partial(
                self.quarantine.add, batch_id, _build_quarantine_rows(incoming)
            )
            update_customers = partial(
                self._settle_customers, batch_id, incoming.customers, scratch
            )
            _, moved_customers = run_concurrently(
                self.spark, [write_quarantine, update_customers]
            )
            moved_orders = self._settle_orders(
                batch_id,
                _filter_valid_records(ORDERS, incoming.orders),
                moved_customers,
                scratch,
            )
            self._settle_lines(
                batch_id,
                _filter_valid_records(ORDER_ITEMS, incoming.order_items),
                moved_orders,
                scratch,
            )

    def tables(self) -> Frames:
        """Return the three typed tables as of the last batch written to all of them."""
        before = self.states[ORDER_ITEMS].next_batch()
        return Frames(*(self._loaded(spec, before) for spec in TABLES))

    def held_back(self, table: Table) -> DataFrame:
        """Return the distinct valid records whose key is not loaded due to a missing parent or conflicting versions."""
        records = _filter_valid_records(table, self.records[table].read()).select(
            *table.columns
        )
        return find_orphans(
            records,
            self._loaded(table, self.states[ORDER_ITEMS].next_batch()),
            table.key,
        ).distinct()

    def result(self) -> DataFrame:
        """Return the union of all three tables, with a ``table_name`` column and nulls for missing columns."""
        customers, orders, items = (
            df.select(lit(name).alias("table_name"), "*")
            for name, df in self.tables()._asdict().items()
        )
        return customers.unionByName(orders, allowMissingColumns=True).unionByName(
            items, allowMissingColumns=True
        )

    def _loaded(self, table: Table, before: int) -> DataFrame:
        """Return a table's loaded rows prior to batch ``before``.

        Few rows are ever replaced, so filtering those out is cheaper than aggregating over every key.
        """
        states = self.states[table].changes(before)
        replaced = (
            states.filter(_can_replace_loaded())
            .groupBy(*table.key)
            .agg(F.max("batch").alias("replaced_in"))
        )
        loaded_df = lookup(
            states.filter("loaded"),
            materialize_summary(replaced, "replaced"),
            table.key,
            "left",
        )
        return loaded_df.filter("replaced_in IS NULL OR replaced_in <= batch").select(
            *table.columns
        )

    def _settle_customers(
        self, batch_id: int, raw: DataFrame, scratch: OwnedFolder
    ) -> DataFrame:
        deduped = cleaning.nullify_overlong_codes(
            cleaning.deduplicate_by_email(raw, CUSTOMERS.columns), CUSTOMERS
        )
        incoming = self.records[CUSTOMERS].add(
            batch_id, deduped.withColumn("email_key", nvl("email", lit("")))
        )
        records = self.records[CUSTOMERS].read()
        affected_ids = (
            drop_orphans(records, incoming, "email_key")
            .select("customer_id")
            .dropna()
            .distinct()
        )
        affected_ids = materialize(affected_ids, "ids", scratch)
        candidates = drop_orphans(
            records, drop_orphans(records, affected_ids, "customer_id"), "email_key"
        )
        current = keep_last(keep_first(candidates, ["email_key"]), CUSTOMERS.key)
        state = affected_ids.join(current, "customer_id", "left").withColumn(
            "loaded", col(POSITION).isNotNull()
        )
        previous = (
            self.states[CUSTOMERS]
            .read(
                before=batch_id,
                only=build_batch_key_filter(affected_ids, "customer_id"),
            )
            .filter("loaded")
        )
        return self._write_state(
            batch_id,
            CUSTOMERS,
            flag_present(state, previous, "customer_id", "was_loaded"),
        )

    def _settle_orders(
        self, batch_id: int, incoming: DataFrame, moved: DataFrame, scratch: OwnedFolder
    ) -> DataFrame:
        logged = _filter_valid_records(
            ORDERS, self.records[ORDERS].read(before=batch_id)
        )
        child_ids = materialize(
            build_batch_key_filter(moved, "customer_id")(logged).select("order_id"),
            "ids",
            scratch,
        )
        filter_affected = build_batch_key_filter(
            incoming.select("order_id").union(child_ids), "order_id"
        )
        previous = materialize(
            filter_affected(logged).select(*ORDERS.columns, POSITION),
            "versions",
            scratch,
        )
        versions = _union_with_new_flag(previous, incoming)
        joined = lookup(
            versions,
            self._parents(batch_id, CUSTOMERS, versions, scratch),
            "customer_id",
            "left",
        )
        loaded, was_loaded = (
            col(name).eqNullSafe(True) for name in ("has_parent", "had_parent")
        )
        state = joined.groupBy("order_id").agg(
            max_by(_non_key_struct(ORDERS), struct(loaded, POSITION)).alias("standing"),
            F.max(loaded).alias("loaded"),
            F.max(was_loaded & ~col("new")).alias("was_loaded"),
        )
        return self._write_state(batch_id, ORDERS, state.select("*", "standing.*"))

    def _settle_lines(
        self, batch_id: int, incoming: DataFrame, moved: DataFrame, scratch: OwnedFolder
    ) -> None:
        orders = self._parents(
            batch_id,
            ORDERS,
            incoming.select("order_id").union(moved.select("order_id")),
            scratch,
        )
        previous = _filter_valid_records(
            ORDER_ITEMS, self.records[ORDER_ITEMS].read(before=batch_id)
        )
        versions = _union_with_new_flag(previous, incoming).filter(
            in_range_of(orders, "order_id")
        )
        item = _non_key_struct(ORDER_ITEMS)
        is_affected = col("new") | (col("has_parent") != col("had_parent"))
        join_fn = lookup if orders.count() <= MAX_KEYS_BY_NAME else spread_join
        state = (
            join_fn(versions, orders, ["order_id"])
            .groupBy(*ORDER_ITEMS.key)
            .agg(
                F.min(item).alias("line"),
                ((F.min(item) == F.max(item)) & F.max("has_parent")).alias("loaded"),
                F.max(col("had_parent") & ~col("new")).alias("replaces"),
                F.max(is_affected).alias("touched"),
            )
            .filter("touched")
        )
        self.states[ORDER_ITEMS].add(
            batch_id, state.select("*", "line.*", lit(batch_id).alias("batch"))
        )

    def _parents(
        self, batch_id: int, table: Table, children: DataFrame, scratch: OwnedFolder
    ) -> DataFrame:
        """Return parent keys that are loaded now (``has_parent``) or were before this batch (``had_parent``).

        The result covers those referenced by ``children`` and may include others.
        """
        (key,) = table.key
        key_count, min_key, max_key = children.agg(
            count(key), F.min(key), F.max(key)
        ).first()

        def filter_parents(states: DataFrame) -> DataFrame:
            in_range = states.filter(col(key).between(min_key, max_key))
            return (
                drop_orphans(in_range, children.select(key).distinct(), key)
                if key_count <= MAX_KEYS_BY_NAME
                else in_range
            )

        state = self.states[table].read(only=filter_parents)
        was_loaded = col("loaded") != (col("moved") & (col("batch") == batch_id))
        parents = state.select(
            *table.key,
            col("loaded").alias("has_parent"),
            was_loaded.alias("had_parent"),
        )
        return materialize(
            parents.filter("has_parent OR had_parent"), "parents", scratch
        )

    def _write_state(self, batch_id: int, table: Table, state: DataFrame) -> DataFrame:
        """Write the updated parent states and return the parents added to or removed from the table."""
        was_loaded = col("was_loaded")
        metadata_cols = {
            "moved": col("loaded") != was_loaded,
            "replaces": was_loaded,
            "batch": lit(batch_id),
        }
        return (
            self.states[table]
            .add(batch_id, state.withColumns(metadata_cols))
            .filter("moved")
        )


def _get_latest_states(table: Table, states: DataFrame) -> DataFrame:
    """Return the latest state for each key. Columns are aggregated separately to allow column pruning."""
    aggregations = {
        name: max_by(name, "batch") for name in states.columns if name not in table.key
    }
    aggregations |= {"batch": F.max("batch"), "replaces": F.max(_can_replace_loaded())}
    return states.groupBy(*table.key).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )


def _can_replace_loaded() -> Column:
    """Return whether a state may supersede a loaded one, defaulting to true if it was written without ``replaces``."""
    return coalesce("replaces", lit(True))


def _non_key_struct(table: Table) -> Column:
    return struct(*(name for name in table.columns if name not in table.key))


def _union_with_new_flag(previous: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union previous and incoming records, flagging the incoming ones as ``new``."""
    return previous.withColumn("new", lit(False)).union(
        incoming.select(*previous.columns, lit(True))
    )


def _with_rejected_record_json(validated: DataFrame) -> DataFrame:
    return validated.withColumn(
        "record", when(col("reason").isNotNull(), to_json("as_sent"))
    )


def _filter_valid_records(table: Table, records: DataFrame) -> DataFrame:
    return records.filter(all_not_null(table.required))


def _build_quarantine_rows(incoming: Frames) -> DataFrame:
    """Build quarantine rows from raw customers and from logged orders and order items."""
    customers = incoming.customers.filter(~all_not_null(CUSTOMERS.key))
    customers = customers.select(
        to_json(struct("*")).alias("record"), lit("missing customer_id").alias("reason")
    )
    return union_all(
        df.filter(col("reason").isNotNull()).select(
            lit(spec.name).alias("feed"), "record", "reason"
        )
        for spec, df in zip(TABLES, incoming._replace(customers=customers))
    )
