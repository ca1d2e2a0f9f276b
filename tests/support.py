"""Test helpers for building inputs and comparing results."""

import random
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom.sources.dataset import Dataset

SCHEMAS = {
    name: table.schema
    for name, table in vars(Dataset).items()
    if hasattr(table, "schema")
}


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples. The schema can be a dataset table name, a DDL string or a StructType."""
    if isinstance(schema, str):
        schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def mutate_lines(seed_lines, tokens, count):
    """Yield fuzzed lines, each with up to three random insertions, deletions or replacements."""
    rng = random.Random(5)
    for _ in range(count):
        line = rng.choice(seed_lines)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(tokens)
                + line[pos + rng.choice([0, 0, 1, 1, 4]) :]
            )
        yield line


def write_dataset(data_dir, **rows):
    """Write each dataset table as Parquet; unspecified tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query against a dataset directory and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result):
    """Collect a DataFrame or Arrow table, in row order, as tuples normalized for comparison across engines."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(map(_to_comparable, column.to_pylist()) for column in table.columns))
    )


def to_multiset(result):
    """Return a Counter of rows for order-independent comparison. A list is assumed to already contain tuples."""
    return Counter(result if isinstance(result, list) else collect_tuples(result))


def values(rows, column):
    return [value for (value,) in collect_tuples(rows.select(column))]


def collect_warehouse_rows(warehouse):
    return [to_multiset(table) for table in warehouse.tables()]


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return tuple(value) if isinstance(value, list) else value


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def failing_once(warehouse, method, table):
    """Temporarily patch a warehouse method to raise OSError on its first call for the given table."""
    original = getattr(warehouse, method)
    failures = [OSError("storage is down")]

    def patched_method(target, *args):
        if target is table and failures:
            raise failures.pop()
        return original(target, *args)

    setattr(warehouse, method, patched_method)
    try:
        yield
    finally:
        delattr(warehouse, method)


def physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()
