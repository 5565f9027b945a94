"""Decode and validate routing rules, and compute their validity intervals in the log.

A rule marks a business table as a dimension and specifies its target table, the fields to keep and
which of them is the row key. Rules come from a snapshot of the rule table taken at start-up and from
a Debezium CDC feed of its later changes.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimloom.config import DEFAULT_CONFIG, SyncConfig
from dimloom.functions import json_values as J
from dimloom.functions.text import ascii_lower, comma_list, decode_utf8, is_non_empty
from dimloom.workspace import coalesce_if_tiny, pin

RULE_FIELDS = (
    "source_table",
    "sink_table",
    "sink_family",
    "sink_columns",
    "sink_row_key",
)
RULE_LOG_SCHEMA = (
    "origin string, seq bigint, op string, source_table string, sink_table string, sink_family string, "
    "sink_columns string, sink_row_key string, former_source string, status string"
)
ACCEPTED = "accepted"

# Sentinel log positions that sort before and after every message.
LOG_START = -(2**63)
LOG_END = 2**63 - 1


def _normalize_name(name: str) -> str:
    return name.replace("_", "").lower()


def bind_rule_columns(df: DataFrame) -> DataFrame:
    """Select the rule fields by name, ignoring case and underscores; missing fields are null."""
    columns_by_name = {
        _normalize_name(name): df[index]
        for index, name in enumerate(df.columns)
        if "." not in name
    }
    return df.select(
        *[
            columns_by_name.get(_normalize_name(field), F.lit(None))
            .cast("string")
            .alias(field)
            for field in RULE_FIELDS
        ]
    )


def _normalized_members(image: Column) -> Column:
    """Return a struct of a row image's field `names` (lowercased, underscores removed) and values (`texts`)."""
    names = F.transform(
        F.map_keys(image), lambda name: ascii_lower(F.replace(name, F.lit("_")))
    )
    return F.struct(names.alias("names"), F.map_values(image).alias("texts"))


def _image_field(image: str, field: str) -> Column:
    return F.expr(
        f"get({image}.texts, int(array_position({image}.names, '{_normalize_name(field)}')) - 1)"
    )


def decode_rule_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate non-null messages and extract the rule fields from each one's row image.

    The image is `before` for a delete and `after` otherwise. `former_source` is the source table
    in `before`, which differs from `source_table` when an update renames it.
    """
    deduplicated = coalesce_if_tiny(
        messages.select("seq", "value").where("value IS NOT NULL")
    ).distinct()
    message = F.col("message")
    op = J.text(message, "op")
    before = J.get_members(message, "before")
    decoded = J.with_parsed_json(
        deduplicated, "message", decode_utf8(F.col("value"))
    ).select(
        "seq",
        op.alias("op"),
        J.text(message, "source", "db").alias("config_db"),
        J.text(message, "source", "table").alias("config_table"),
        J.member_count(message).isNotNull().alias("is_object"),
        _normalized_members(
            F.when(op == "d", before).otherwise(J.get_members(message, "after"))
        ).alias("image"),
        _normalized_members(before).alias("before"),
    )
    return decoded.withColumns(
        {
            **{field: _image_field("image", field) for field in RULE_FIELDS},
            "former_source": _image_field("before", "source_table"),
            "has_image": F.col("image.names").isNotNull(),
        }
    ).drop("image", "before")


def _validation_status(is_delete: Column) -> Column:
    """Validate a rule's fields. A delete only requires the source and sink table names."""
    key_field = F.col("sink_row_key")
    columns = comma_list(F.col("sink_columns"))
    has_table_names = is_non_empty(F.col("source_table")) & is_non_empty(
        F.col("sink_table")
    )
    is_complete = (
        (F.size(comma_list(F.col("sink_family"))) > 0)
        & (F.size(columns) > 0)
        & is_non_empty(key_field)
    )
    return (
        F.when(~has_table_names, "incomplete")
        .when(is_delete, ACCEPTED)
        .when(~is_complete, "incomplete")
        .when(~F.array_contains(columns, key_field), "key_not_kept")
        .otherwise(ACCEPTED)
    )


def snapshot_log(snapshot: DataFrame) -> DataFrame:
    """Convert the rule table snapshot to read events matching `RULE_LOG_SCHEMA`."""
    return bind_rule_columns(snapshot).select(
        F.lit("snapshot").alias("origin"),
        F.lit(0).cast("bigint").alias("seq"),
        F.lit("r").alias("op"),
        *RULE_FIELDS,
        F.lit(None).cast("string").alias("former_source"),
        _validation_status(F.lit(False)).alias("status"),
    )


def feed_log(messages: DataFrame, config: SyncConfig = DEFAULT_CONFIG) -> DataFrame:
    """Convert CDC messages to events matching `RULE_LOG_SCHEMA`; `status` is `ACCEPTED` or the rejection reason."""
    is_rule_database = F.col("config_db").eqNullSafe(config.rule_database)
    is_rule_table = F.col("config_table").eqNullSafe(config.rule_table)
    status = (
        F.when(~F.col("is_object"), "malformed")
        .when(~(is_rule_database & is_rule_table), "foreign")
        .when(~F.col("has_image"), "no_image")
        .otherwise(_validation_status(F.col("op").eqNullSafe("d")))
    )
    return decode_rule_messages(messages).select(
        F.lit("feed").alias("origin"),
        "seq",
        "op",
        *RULE_FIELDS,
        "former_source",
        status.alias("status"),
    )


def rule_log(
    snapshot: DataFrame, messages: DataFrame, config: SyncConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Union the snapshot and the CDC feed into one validated rule log."""
    return snapshot_log(snapshot).unionByName(feed_log(messages, config))


def _timeline(log: DataFrame, reset_on_update: bool) -> DataFrame:
    is_delete = F.col("op").eqNullSafe("d")
    is_update = ~F.coalesce(F.col("op").isin("r", "c", "d"), F.lit(False))
    # An update that renames a source also closes the old name's rule, so it belongs to both histories.
    affected_sources = F.array_distinct(
        F.array("source_table", F.when(is_update, F.col("former_source")))
    )
    source_window = Window.partitionBy("affected").orderBy("position")
    target_window = Window.partitionBy("sink_table", "resets").orderBy("position")
    return (
        log.where(F.col("status") == ACCEPTED)
        .select(
            "origin",
            "seq",
            "op",
            *RULE_FIELDS,
            comma_list(F.col("sink_family")).alias("families"),
            F.sort_array(comma_list(F.col("sink_columns"))).alias("kept_columns"),
            F.when(F.col("origin") == "snapshot", LOG_START)
            .otherwise(F.col("seq"))
            .alias("position"),
            (~is_delete).alias("routes"),
            (is_delete | (is_update & F.lit(reset_on_update))).alias("resets"),
            F.explode(affected_sources).alias("affected"),
        )
        .where(F.col("affected").isNotNull())
        .withColumn("valid_to", F.lead("position").over(source_window))
        .where(F.col("affected") == F.col("source_table"))
        .withColumn(
            "previous_reset",
            F.when(F.col("resets"), F.lag("position").over(target_window)),
        )
        .drop("affected")
    )


@dataclass(frozen=True)
class RuleSet:
    """The accepted rule events, ready to be joined with changes.

    `events` has one row per event. An event with `routes` set is its source's rule from `position` (inclusive)
    to `valid_to` (exclusive). An event with `resets` set truncates its target before any change at the same
    position. `is_small` means `workspace.pin` verified that the events are small enough to broadcast; larger
    rule sets use a shuffle join.
    """

    events: DataFrame
    is_small: bool

    @classmethod
    def from_log(cls, log: DataFrame, config: SyncConfig = DEFAULT_CONFIG) -> "RuleSet":
        events = pin(
            _timeline(coalesce_if_tiny(log), config.reset_on_rule_update), "rules"
        )
        return cls(events, events.isLocal())

    def for_join(self, rules: DataFrame) -> DataFrame:
        """Add a broadcast hint to a DataFrame derived from these rules if the rule set is small."""
        return F.broadcast(rules) if self.is_small else rules

    def versions(self) -> DataFrame:
        return self.events.where("routes")

    def current(self) -> DataFrame:
        """Return the rules in effect after the last event."""
        return self.versions().where(F.col("valid_to").isNull())

    def resets(self) -> DataFrame:
        return self.events.where("resets")

    def until(self, seq: int) -> "RuleSet":
        """Return the rule set as of log position `seq`."""
        events = self.events.where(F.col("position") <= seq)
        return RuleSet(
            events.withColumn(
                "valid_to", F.when(events.valid_to <= seq, events.valid_to)
            ),
            self.is_small,
        )

    def without_resets(self) -> "RuleSet":
        return RuleSet(self.events.withColumn("resets", F.lit(False)), self.is_small)

    def frozen(self) -> "RuleSet":
        """Return the current rules, backdated to `LOG_START` and with resets disabled."""
        return RuleSet(
            self.current().withColumn("position", F.lit(LOG_START)), self.is_small
        ).without_resets()

    def for_targets(
        self, tables: Collection[str], columns: Collection[str] | None = None
    ) -> "RuleSet":
        """Filter to the rules for the given target tables, optionally keeping only the row key and `columns`."""
        events = self.events.where(F.col("sink_table").isin(*tables))
        if columns is not None:
            selected_columns = F.array("sink_row_key", *map(F.lit, columns))
            events = events.withColumn(
                "kept_columns", F.array_intersect("kept_columns", selected_columns)
            )
        return RuleSet(events, self.is_small)

    def sharing_targets(self) -> "RuleSet":
        """Filter to the rules whose target table has had more than one source."""
        target_window = Window.partitionBy("sink_table")
        is_shared = F.min("source_table").over(target_window) != F.max(
            "source_table"
        ).over(target_window)
        events = pin(
            coalesce_if_tiny(self.events)
            .withColumn("shared", is_shared)
            .where("shared")
            .drop("shared"),
            "rules",
        )
        return RuleSet(events, events.isLocal())

    def few_sources(self, max_sources: int = 6) -> set[str] | None:
        """Return the source tables that ever had a rule; None if they exceed `max_sources` or the rule set is large."""
        if not self.is_small:
            return None
        sources = {
            row.source_table for row in self.versions().select("source_table").collect()
        }
        return sources if len(sources) <= max_sources else None

    def with_next_reset(self, df: DataFrame) -> DataFrame:
        """Add `next_reset`: the position of the first reset of the row's `sink_table` after its `seq`, or `LOG_END`."""
        reset_epochs = self.resets().select(
            F.col("sink_table").alias("_target"),
            F.coalesce("previous_reset", F.lit(LOG_START)).alias("_since"),
            F.col("position").alias("_until"),
        )
        in_epoch = (F.col("_since") <= F.col("seq")) & (F.col("seq") < F.col("_until"))
        return (
            df.join(
                self.for_join(reset_epochs),
                (F.col("sink_table") == F.col("_target")) & in_epoch,
                "left",
            )
            .withColumn("next_reset", F.coalesce("_until", F.lit(LOG_END)))
            .drop("_target", "_since", "_until")
        )

    def surviving(self, df: DataFrame) -> DataFrame:
        """Drop the rows whose `sink_table` is reset after their `seq`."""
        resets = self.resets().select(
            F.col("sink_table").alias("_target"), F.col("position").alias("_until")
        )
        has_later_reset = (F.col("sink_table") == F.col("_target")) & (
            F.col("seq") < F.col("_until")
        )
        return df.join(self.for_join(resets), has_later_reset, "left_anti")

    def table_states(
        self, positions: Sequence[int] = (LOG_END,), keep_fed: bool = True
    ) -> DataFrame:
        """Compute the net effect of the rules on each target table, as of each given position.

        `reset_seq` is the position at which the table was last dropped, if ever. `families` and `created_seq`
        come from the first rule that targets it afterwards, and are null if none does. With `keep_fed`,
        an older rule from another source that is still in effect also counts, so that deleting one
        of two rules with a shared target leaves the other a table to write to.
        """
        cutoffs = F.lit(sorted(set(positions))).cast("array<bigint>")
        events = coalesce_if_tiny(self.events).withColumn("as_of", F.explode(cutoffs))
        last_reset = F.max(F.when(F.col("resets"), F.col("position")))
        events = events.where(F.col("position") <= F.col("as_of")).withColumn(
            "reset_seq", last_reset.over(Window.partitionBy("as_of", "sink_table"))
        )
        requires_table = F.col("reset_seq").isNull() | (
            F.col("position") >= F.col("reset_seq")
        )
        if keep_fed:
            requires_table |= F.coalesce("valid_to", F.lit(LOG_END)) > F.col(
                "reset_seq"
            )
        sort_key = F.when(
            F.col("routes") & requires_table, F.struct("position", "source_table")
        )
        return events.groupBy("as_of", "sink_table", "reset_seq").agg(
            F.min_by("families", sort_key).alias("families"),
            F.min_by("seq", sort_key).alias("created_seq"),
        )
