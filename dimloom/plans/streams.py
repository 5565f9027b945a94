"""Plans that run a streaming job to completion over a recorded dataset and return its stored output.

Jobs that are sensitive to delivery order replay the recording in several parts. The others stream its
files directly. Checkpoints are stored under `output`, so rerunning a plan resumes it.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.jobs.sync import sync
from dimloom.plans.inputs import CELL_COLUMNS, Inputs, resolve_output_path
from dimloom.plans.rehearsal import (
    NUM_PARTS,
    arrival_split_points,
    long_running_options,
    replay_recording,
    recorded_feeds,
    sources,
    available_now_options,
)
from dimloom.sinks.tables import keyed_table
from dimloom.sources.feeds import Feeds
from dimloom.sources.positions import START_MODES, StartPosition, with_committed_offsets
from dimloom.sources.replay import (
    RecordedFeeds,
    Recording,
    even_split_points,
    part_number,
)
from dimloom.streaming.catch_up import GroupCatchUp
from dimloom.streaming.dimensions import start_sync
from dimloom.streaming.forwarding import Archive, FactChanges, RoutedRecords
from dimloom.streaming.ingest import Ingest
from dimloom.streaming.joined_tables import BusinessEvents, OrderLines, ProductBrands
from dimloom.streaming.monitors import (
    ChangeRateMonitor,
    ConsumptionMonitor,
    ResendMonitor,
)
from dimloom.streaming.rule_feed import CURRENT_RULES_SCHEMA, RuleFeed, start_rule_state
from dimloom.streaming.runner import RESTART_PERIOD_SECONDS, run_with_restarts
from dimloom.streaming.sales import HourlySales, RegionCounts
from dimloom.workspace import scratch_path

_SUBSCRIBED_AT = datetime(2024, 3, 25, tzinfo=UTC)


def dim_sync_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync the dimension tables from the topic while applying rule updates, and return their cells."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(output)
    feeds = recorded_feeds(inputs)
    replay_recording(
        start_sync(
            warehouse,
            *sources(inputs, feeds),
            long_running_options(spark, warehouse.path),
        ),
        feeds,
        feeds.parts,
    )
    return warehouse.store.cells().select(*CELL_COLUMNS)


def dim_sync_live_feeds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    subscribed_at: datetime = _SUBSCRIBED_AT,
) -> DataFrame:
    """Sync from the topic's latest offsets using independently ordered feeds, and return the cells.

    Change messages that arrived before `subscribed_at` are skipped. Rule messages are delivered by their own
    timestamps, and each batch is routed using the rules received so far.
    """
    inputs = Inputs(spark, data_dir)
    split_points = arrival_split_points(
        inputs.messages.where(F.col("arrived_at") >= subscribed_at)
    )
    rule_time = F.try_multiply(
        F.get_json_object("value", "$.ts_ms").try_cast("bigint"), F.lit(1000)
    )
    warehouse = inputs.warehouse(output)
    feeds = RecordedFeeds(
        inputs.messages, inputs.rule_messages, split_points, rule_time
    )
    options = long_running_options(spark, warehouse.path)
    start = StartPosition("latest", subscribed_at=subscribed_at)
    with start_sync(
        warehouse, *sources(inputs, feeds), options, start=start, shared_order=False
    ) as job:
        for part in feeds.parts:
            for feed in (feeds.rules, feeds.changes):
                feed.deliver(part)
                job.drain()
    return warehouse.store.cells().select(*CELL_COLUMNS)


def warehouse_ingest_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest one stream into all warehouse layers, restarting before the last part, and return their inventory."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_path(spark, output)
    feeds = recorded_feeds(inputs)
    store = inputs.warehouse(output).store
    if store.table.is_new:
        store.load(inputs.stored())
    for parts in (feeds.parts[:-1], feeds.parts[-1:]):
        ingest = Ingest(inputs.warehouse(output))
        replay_recording(
            ingest.start(*sources(inputs, feeds), long_running_options(spark, output)),
            feeds,
            parts,
        )
    return ingest.inventory(ingest.publish_wide())


def consumer_group_catch_up(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    group: str = "dim_sync",
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream a consumer group's backlog into a store that is synced up to its commits, and report the progress."""
    inputs, output = Inputs(spark, data_dir), resolve_output_path(spark, output)
    dataset = inputs.dataset
    warehouse = inputs.warehouse(output)
    offsets = dataset.read("consumer_offsets")
    if warehouse.store.table.is_new:
        warehouse.store.load(inputs.stored())
    if warehouse.store.table.properties.get("synced_for") != group:
        consumed = with_committed_offsets(inputs.messages, offsets, group).where(
            F.col("msg_offset") < F.col("committed_offset")
        )
        sync(warehouse, consumed, inputs.rule_snapshot, inputs.rule_messages)
        warehouse.store.table.publish(synced_for=group)
    source_patterns = [
        dataset.pattern(name)
        for name in ("change_messages", "rule_snapshot", "rule_messages")
    ]

    def run_catch_up() -> None:
        job = GroupCatchUp(inputs.warehouse(output), group, offsets)
        job.start(
            Feeds(*source_patterns, batch_bytes=batch_bytes),
            available_now_options(spark, output),
        ).wait()

    run_with_restarts(run_catch_up, period_seconds=RESTART_PERIOD_SECONDS)
    return GroupCatchUp(inputs.warehouse(output), group, offsets).progress()


def dim_sku_denormalized_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a denormalized product and brand table, propagating a brand's changes to all its products."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.warehouse(output)
    feeds = recorded_feeds(inputs)
    product_brands = ProductBrands(
        spark, f"{warehouse.path}/product_brands", warehouse.store
    )
    options = long_running_options(spark, warehouse.path)
    replay_recording(
        start_sync(
            warehouse,
            *sources(inputs, feeds),
            options,
            after_write=product_brands.refresh,
        ),
        feeds,
        feeds.parts,
    )
    return product_brands.read()


def _run_forwarding_job(
    inputs: Inputs, sink: RoutedRecords | FactChanges, output: str, echo: bool = False
) -> DataFrame:
    feeds = recorded_feeds(inputs)
    rule_feed = RuleFeed(
        inputs.rule_snapshot, feeds.rules.stream(), output, inputs.config, echo
    )
    replay_recording(
        sink.start(
            feeds.changes.stream(),
            rule_feed,
            long_running_options(inputs.spark, output),
        ),
        feeds,
        feeds.parts,
    )
    return sink.read()


def dim_route_unfiltered_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forward every message whose table has a rule, pruned and tagged but not validated, and print rule messages."""
    output = resolve_output_path(spark, output)
    return _run_forwarding_job(
        Inputs(spark, data_dir),
        RoutedRecords(spark, f"{output}/routed"),
        output,
        echo=True,
    )


def fact_changes_split_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route changes that match no dimension rule to the fact layer, partitioned by business table."""
    output = resolve_output_path(spark, output)
    return _run_forwarding_job(
        Inputs(spark, data_dir), FactChanges(spark, f"{output}/facts"), output
    )


def rule_state_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of the current rule for each source table, built from the snapshot and the rule feed."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_path(spark, output)
    feed = RuleFeed(
        inputs.rule_snapshot,
        inputs.dataset.stream("rule_messages"),
        output,
        inputs.config,
    )
    table = keyed_table(
        spark, f"{output}/current_rules", CURRENT_RULES_SCHEMA, ["source_table"]
    )
    start_rule_state(feed, table, available_now_options(spark, output)).wait()
    return table.read()


def change_stream_land(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode, deduplicate and archive the topic's messages for replay, partitioned by arrival date."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_path(spark, output)
    archive = Archive(spark, f"{output}/archive")
    archive.start(
        inputs.dataset.stream("change_messages"), available_now_options(spark, output)
    ).wait()
    return archive.read()


def change_start_positions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    group: str = "dim_sync",
    modes: tuple[str, ...] = START_MODES,
    subscribed_at: datetime = _SUBSCRIBED_AT,
) -> DataFrame:
    """What a consumer group reads under each start mode; the offsets reached are saved for the next start."""
    dataset = Inputs(spark, data_dir).dataset
    output = resolve_output_path(spark, output)
    changes = dataset.stream("change_messages")
    offsets = dataset.read("consumer_offsets")
    monitor = ConsumptionMonitor(spark, f"{output}/offsets")
    monitor.start(
        changes,
        offsets,
        group,
        modes,
        available_now_options(spark, output),
        subscribed_at,
    ).wait()
    return monitor.read()


def _run_topic_job(
    inputs: Inputs,
    kind: type[ChangeRateMonitor | ResendMonitor | OrderLines | BusinessEvents],
    output: str | None,
) -> DataFrame:
    output = resolve_output_path(inputs.spark, output)
    table = kind(inputs.spark, f"{output}/table")
    options = available_now_options(inputs.spark, output)
    table.start(
        inputs.dataset.stream("change_messages"), inputs.config.database, options
    ).wait()
    return table.read()


def change_rate_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report inserts, updates, deletes and delays per business table and hour, deduplicating redeliveries."""
    return _run_topic_job(Inputs(spark, data_dir), ChangeRateMonitor, output)


def change_resends_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect changes that the CDC process resent at a new position."""
    return _run_topic_job(Inputs(spark, data_dir), ResendMonitor, output)


def order_lines_join_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join streaming order lines to their order headers, regardless of which arrives first."""
    return _run_topic_job(Inputs(spark, data_dir), OrderLines, output)


def business_events_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return registrations, cart additions, orders, cancellations, payments, refunds and comments with their users."""
    events = _run_topic_job(Inputs(spark, data_dir), BusinessEvents, output)
    return events.drop("commit_s", "field_names", "field_values")


def region_count_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute a running sales count per region, restarting the job before the last part of the recording."""
    sales = Inputs(spark, data_dir).sales()
    output = resolve_output_path(spark, output)
    sold_at = F.unix_micros("ts")
    recording = Recording(
        sales, part_number(sold_at, even_split_points(sales, sold_at, NUM_PARTS))
    )
    # Sales have no stream position to deduplicate on, so each new recording must be counted from zero.
    options = long_running_options(spark, scratch_path(spark, "region_counts"))
    for parts in (range(NUM_PARTS - 1), [NUM_PARTS - 1]):
        replay_recording(
            RegionCounts(spark, output).start(recording.stream(), options),
            recording,
            parts,
        )
    return RegionCounts(spark, output).read()


def sales_enrich_hourly_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute hourly totals per region and buyer level, updating them for late-arriving sales."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_path(spark, output)
    hourly_sales = HourlySales(spark, f"{output}/totals")
    hourly_sales.start(
        inputs.dataset.stream("region_sales"),
        inputs.stored(),
        available_now_options(spark, output),
    ).wait()
    return hourly_sales.read()
