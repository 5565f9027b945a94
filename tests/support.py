"""Helpers for building test input and comparing results."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from dimloom.plans.duckdb_sql import build_statement
from dimloom.sources.parquet import read_stream
from dimloom.sources.schemas import SCHEMAS_BY_TABLE

START = datetime(2024, 3, 4, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "decimal(16,2)": pa.decimal128(16, 2),
}


def arrow_table(schema, rows):
    columns = [column.split(" ") for column in schema.split(", ")]
    arrays = {
        name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, (name, dtype) in enumerate(columns)
    }
    return pa.table(arrays)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples. `schema` is an input table name or a DDL schema string."""
    return spark.createDataFrame(
        arrow_table(SCHEMAS_BY_TABLE.get(schema, schema), rows)
    )


def write_dataset(data_dir, **tables):
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in SCHEMAS_BY_TABLE.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, table):
    columns = [column.split(" ")[0] for column in SCHEMAS_BY_TABLE[table].split(", ")]
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=columns
        ).to_pylist()
    ]


def message(seq, value, arrived_at=None):
    value_bytes = value.encode() if isinstance(value, str) else value
    return (
        seq,
        seq % 3,
        seq,
        arrived_at or START + timedelta(seconds=seq),
        None,
        value_bytes,
    )


def change(seq, table, op, data, arrived_at=None, **envelope_fields):
    """Build a CDC message. `data` is a dict, or raw JSON text when the exact serialization matters."""
    envelope = json.dumps(
        {"database": "shop", "table": table, "type": op, **envelope_fields}
    )
    payload = data if isinstance(data, str) else json.dumps(data, ensure_ascii=False)
    return message(seq, f'{envelope[:-1]}, "data": {payload}}}', arrived_at)


def rule(source, columns, sink=None, family="info", key="id"):
    return source, sink or f"dim_{source}", family, columns, key


def rule_edit(seq, op, after=None, before=None, database="shop_config"):
    fields = (
        "source_table",
        "sink_table",
        "sink_family",
        "sink_columns",
        "sink_row_key",
    )
    images = {
        side: row and dict(zip(fields, row, strict=True))
        for side, row in (("before", before), ("after", after))
    }
    return seq, json.dumps(
        {"op": op, **images, "source": {"db": database, "table": "dim_rules"}}
    )


class Inbox:
    """A streaming file source directory that tests write Parquet files to."""

    def __init__(self, spark, parent, table):
        self._spark = spark
        self._schema = SCHEMAS_BY_TABLE[table]
        self.folder = Path(parent) / f"{table}.parquet"
        self.folder.mkdir()

    def stream(self):
        return read_stream(self._spark, str(self.folder), self._schema)

    def deliver(self, *rows):
        staging_path = self.folder / f".{uuid4().hex}"
        pq.write_table(arrow_table(self._schema, rows), staging_path)
        return staging_path.rename(self.folder / f"{staging_path.name[1:]}.parquet")


def _hashable(value):
    return tuple(map(_hashable, value)) if isinstance(value, list) else value


def to_multiset(result):
    """Return the rows of a DataFrame or Arrow table as a multiset of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return Counter(
        zip(
            *[map(_hashable, column.to_pylist()) for column in table.columns],
            strict=True,
        )
    )


def as_rows(cells_df):
    """Collect cells into {(table, row key): {qualifier: value}}, for tests that use a single column family."""
    rows = {}
    for cell in cells_df.collect():
        rows.setdefault((cell.sink_table, cell.row_key), {})[
            cell.qualifier
        ] = cell.value
    return rows


def values_on_disk(store_dir):
    """Return the cell values in all Parquet files under `store_dir`, including files the store no longer reads."""
    files = Path(store_dir).rglob("*.parquet")
    return {
        value
        for file in files
        for value in pq.ParquetFile(file).read()["value"].to_pylist()
    }


def run_duckdb(data_dir, sql):
    """Run SQL in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS_BY_TABLE:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def expected_result(data_dir, plan_name):
    return run_duckdb(data_dir, build_statement(plan_name))


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
