"""Business events derived from the shop's CDC records: registrations, cart additions, orders, payments, etc."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimloom.functions import json_values as J
from dimloom.functions.evaluation import evaluate_once
from dimloom.functions.text import map_lookup
from dimloom.operators.envelopes import INSERT, UPDATE, message_digest, with_payload

# Maps each business table to the event type of its inserts.
_INSERT_EVENTS = {
    "user": "user_register",
    "cart": "cart_add",
    "order_line": "order_detail",
    "payment": "payment_success",
    "refund": "order_refund",
    "comment": "comment",
}
_CANCELLED = "cancelled"

EVENT_TABLES = (*_INSERT_EVENTS, "order")
EVENTS_SCHEMA = (
    "seq bigint, event_type string, row_key string, own_user string, order_key string, sku_key string, "
    "quantity bigint, commit_s bigint, field_names array<string>, field_values array<string>, digest binary"
)


def _quantity(row_image: str) -> Column:
    """Return the quantity from the `data` or `old` row image, or null if it is not a 32-bit JSON integer."""
    return (
        J.get_integer(F.col("envelope"), row_image, "quantity")
        .try_cast("int")
        .cast("bigint")
    )


def with_events(changes: DataFrame) -> DataFrame:
    """Extract events from valid changes that have an id, as `EVENTS_SCHEMA` plus `source_table`, `op` and `data`.

    Events come from inserts, updates that cancel an order, and updates that increase a cart's quantity (with
    the delta as `quantity`). Order inserts are retained with a null `event_type` because they map orders to users.
    """
    table = F.col("source_table")
    op = F.col("op")
    envelope = F.col("envelope")
    data = F.col("data")
    quantity_delta = _quantity("data") - _quantity("old")
    is_cancellation = (J.text(envelope, "data", "status") == _CANCELLED) & (
        J.text(envelope, "old", "status") != _CANCELLED
    )
    event_type = (
        F.when(op == INSERT, map_lookup(table, _INSERT_EVENTS))
        .when((op == UPDATE) & (table == "order") & is_cancellation, "order_cancel")
        .when(
            (op == UPDATE) & (table == "cart") & (quantity_delta > 0),
            _INSERT_EVENTS["cart"],
        )
    )
    classified_changes = evaluate_once(changes, "event_type", event_type).where(
        F.col("event_type").isNotNull() | (op == INSERT)
    )
    return (
        with_payload(classified_changes)
        .where(data["id"] != "")
        .select(
            "seq",
            "event_type",
            data["id"].alias("row_key"),
            data[F.when(table == "user", "id").otherwise("user_id")].alias("own_user"),
            data[F.when(table == "order", "id").otherwise("order_id")].alias(
                "order_key"
            ),
            data["sku_id"].alias("sku_key"),
            F.when((op == UPDATE) & (table == "cart"), quantity_delta)
            .otherwise(_quantity("data"))
            .alias("quantity"),
            "commit_s",
            *J.field_arrays(data),
            message_digest().alias("digest"),
            table,
            op,
            data,
        )
    )
