"""CLI command handlers. The first line of each handler's docstring is used as its help text."""

import inspect
import sys
from argparse import Namespace
from collections.abc import Callable
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from dimloom.config import SyncConfig
from dimloom.jobs import maintenance
from dimloom.jobs import sync as batch
from dimloom.jobs.daily import DailyMerge
from dimloom.jobs.warehouse import Warehouse
from dimloom.operators.routing import deleted_rows
from dimloom.operators.rules import RuleSet, rule_log
from dimloom.operators.skew import salted_count
from dimloom.plans.index import all_plans
from dimloom.sinks.store import DimensionStore
from dimloom.sources import schemas
from dimloom.sources.feeds import Feeds
from dimloom.sources.parquet import with_row_id
from dimloom.sources.positions import StartPosition
from dimloom.streaming.catch_up import GroupCatchUp
from dimloom.streaming.dimensions import start_sync
from dimloom.streaming.ingest import Ingest
from dimloom.streaming.joined_tables import BusinessEvents
from dimloom.streaming.runner import (
    RunningJob,
    StreamOptions,
    print_rows,
    run_with_restarts,
)


def _get_dataclass_args(dataclass_type: type, args: Namespace) -> dict:
    """Return the parsed arguments that match the dataclass's fields."""
    return {
        field.name: getattr(args, field.name)
        for field in fields(dataclass_type)
        if field.name in args
    }


def _build_config(args: Namespace) -> SyncConfig:
    return SyncConfig(**_get_dataclass_args(SyncConfig, args))


def _build_feeds(args: Namespace) -> Feeds:
    options = {
        name: dict(getattr(args, name, ()))
        for name in ("kafka_options", "jdbc_options")
    }
    return Feeds(**_get_dataclass_args(Feeds, args) | options)


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.output, _build_config(args))


def _open_existing_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    warehouse = _warehouse(spark, args)
    if not warehouse.store.table.version:
        raise SystemExit(f"there is no warehouse at {args.output}")
    return warehouse


def _messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.CHANGE_MESSAGES).parquet(args.changes)


def _rule_feeds(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    rule_messages = spark.read.schema(schemas.RULE_MESSAGES).parquet(args.rule_messages)
    return _build_feeds(args).snapshot(spark, _build_config(args)), rule_messages


def _rules(spark: SparkSession, args: Namespace) -> RuleSet:
    return RuleSet.from_log(
        rule_log(*_rule_feeds(spark, args), _build_config(args)), _build_config(args)
    )


def _offsets(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        spark.read.schema(schemas.CONSUMER_OFFSETS).parquet(args.offsets)
        if args.offsets
        else None
    )


def _read_change_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    start_position = StartPosition(args.start, args.group).anchored(
        spark, args.checkpoint
    )
    return _build_feeds(args).change_stream(
        spark, start_position, _offsets(spark, args)
    )


def _read_live_sources(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        _read_change_stream(spark, args),
        _build_feeds(args).snapshot(spark, _build_config(args)),
        _build_feeds(args).rule_stream(spark),
    )


def _run_streaming_job(
    args: Namespace,
    start_job: Callable[[StreamOptions], RunningJob],
    shared_order: bool = True,
) -> None:
    if args.kafka and shared_order and not args.seq:
        suggested_flags = (
            "--seq or --no-shared-order" if "shared_order" in args else "--seq"
        )
        raise SystemExit(
            f"Kafka offsets don't order rules against changes: give {suggested_flags}"
        )
    options = StreamOptions(args.checkpoint, None if args.once else args.interval)
    run_with_restarts(
        lambda: start_job(options).wait(),
        args.restarts,
        args.restart_delay,
        args.restart_period,
    )


def _output_result(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        print_rows(result)


def _print_obsolete_paths(store: DimensionStore) -> None:
    for path in store.table.obsolete_paths():
        print(f"obsolete: {path}", file=sys.stderr)


def sync(spark: SparkSession, args: Namespace) -> None:
    """Apply the change topic to the dimension tables, using the rule in effect at each change's log position."""
    batch.sync(
        _warehouse(spark, args),
        _messages(spark, args),
        *_rule_feeds(spark, args),
        compact=args.compact,
    )


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Build new dimension tables from the full change topic using the current rules."""
    batch.rebuild(
        _warehouse(spark, args), _messages(spark, args), *_rule_feeds(spark, args)
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Build new dimension tables from a source dump and subsequent changes."""
    dump = spark.read.schema(schemas.SOURCE_ROWS).parquet(args.dump)
    batch.backfill(
        _warehouse(spark, args), dump, _messages(spark, args), *_rule_feeds(spark, args)
    )


def merge_day(spark: SparkSession, args: Namespace) -> None:
    """Merge the messages that arrived on one day and report the resulting table sizes."""
    daily_merge = DailyMerge(_warehouse(spark, args), *_rule_feeds(spark, args))
    daily_merge.merge_day(_messages(spark, args), args.day)
    sizes = daily_merge.sizes()
    _output_result(sizes.where(sizes.arrival_day == args.day), args.result)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Stream changes from files or Kafka into the dimension tables, restarting on failure."""

    def start_job(options: StreamOptions) -> RunningJob:
        return start_sync(
            _warehouse(spark, args),
            *_read_live_sources(spark, args),
            options,
            shared_order=args.shared_order,
        )

    _run_streaming_job(args, start_job, args.shared_order)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest one stream into the archive, routed changes, dimensions and facts; publish wide tables when it ends."""
    _run_streaming_job(
        args,
        lambda options: Ingest(_warehouse(spark, args)).start(
            *_read_live_sources(spark, args), options
        ),
    )
    ingest_job = Ingest(_warehouse(spark, args))
    _output_result(ingest_job.inventory(ingest_job.publish_wide()), args.result)


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Work off a consumer group's backlog into an existing warehouse, committing its offsets there."""

    def build_job() -> GroupCatchUp:
        return GroupCatchUp(
            _open_existing_warehouse(spark, args), args.group, _offsets(spark, args)
        )

    _run_streaming_job(
        args, lambda options: build_job().start(_build_feeds(args), options)
    )
    _output_result(build_job().progress(), args.result)


def events(spark: SparkSession, args: Namespace) -> None:
    """Stream the change topic into one table per business event type, with each event's user."""

    def start_job(options: StreamOptions) -> RunningJob:
        return BusinessEvents(spark, args.output).start(
            _read_change_stream(spark, args), args.database, options
        )

    _run_streaming_job(args, start_job, shared_order=False)


def get(spark: SparkSession, args: Namespace) -> None:
    """Show the cells of one dimension row."""
    _output_result(
        _open_existing_warehouse(spark, args).store.get(args.table, args.row_key),
        args.result,
    )


def create_table(spark: SparkSession, args: Namespace) -> None:
    """Create a table with the given column families if it does not exist."""
    _open_existing_warehouse(spark, args).store.create_table(args.table, args.families)


def drop_table(spark: SparkSession, args: Namespace) -> None:
    """Drop a table, if it exists."""
    store = _open_existing_warehouse(spark, args).store
    store.drop_table(args.table)
    _print_obsolete_paths(store)


def delete_rows(spark: SparkSession, args: Namespace) -> None:
    """Delete rows by table and row key."""
    store = _open_existing_warehouse(spark, args).store
    store.delete_rows(spark.read.parquet(args.keys))
    _print_obsolete_paths(store)


def prune(spark: SparkSession, args: Namespace) -> None:
    """Remove tables, column families and columns that no current rule references."""
    store = _open_existing_warehouse(spark, args).store
    _output_result(maintenance.prune_to_rules(store, _rules(spark, args)), args.result)
    _print_obsolete_paths(store)


def maintain(spark: SparkSession, args: Namespace) -> None:
    """Drop, create and prune tables to match the current rules, and apply the change topic's deletes."""
    store = _open_existing_warehouse(spark, args).store
    rules = _rules(spark, args)
    deletes = deleted_rows(_messages(spark, args), args.database, rules)
    _output_result(maintenance.maintain(store, rules, deletes), args.result)
    _print_obsolete_paths(store)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the dimension store for faster reads and print the obsolete paths."""
    _open_existing_warehouse(spark, args).store.compact()
    obsolete(spark, args)


def obsolete(spark: SparkSession, args: Namespace) -> None:
    """Print unreferenced paths from earlier runs. Deleted cells remain on disk until these paths are removed."""
    for path in _open_existing_warehouse(spark, args).store.table.obsolete_paths():
        print(path)


def count(spark: SparkSession, args: Namespace) -> None:
    """Count rows per value of a heavily skewed column, using salting."""
    _output_result(
        salted_count(
            with_row_id(spark.read.parquet(args.input)),
            args.column,
            args.salts,
            "row_id",
        ),
        args.result,
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in plan on a dataset directory."""
    plan = all_plans()[args.plan]
    output_kwargs = {"output": args.output} if args.output else {}
    if output_kwargs and "output" not in inspect.signature(plan).parameters:
        raise SystemExit(f"{args.plan} writes no tables of its own; use --result")
    _output_result(plan(spark, args.data_dir, **output_kwargs), args.result)
