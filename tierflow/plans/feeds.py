"""The two e-commerce feeds: what their rows look like and how versions compete.

The control tables say which columns are keys, which are required and which
rules format them. What they cannot say lives here: the feed table holding the
landed rows, the shape of the time text each feed delivers, and which version
of a key wins when one file carries several.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierflow.operators.merge import lifecycle_completeness
from tierflow.sources.control import FeedConfig, RuleSet

ORDER_LIFECYCLE = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")


@dataclass(frozen=True)
class FeedSpec:
    """Static description of one feed."""

    process_id: str
    table: str
    data_columns: tuple[str, ...]
    time_columns: Mapping[str, str | Callable[[Column], Column]]
    event_time: str
    key_columns: tuple[str, ...] | None = None
    preference: Callable[[], list[Column]] = field(default=lambda: [])
    required_columns: tuple[str, ...] = ()
    formats: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def complete(self, rules: RuleSet) -> RuleSet:
        """The configured rules with what the feed needs in any case.

        Required columns add to the configured ones. Keys and formats apply
        where the control table has none for the feed or column.
        """
        return replace(
            rules,
            key_columns=rules.key_columns or self.key_columns or (),
            required_columns=tuple(sorted({*rules.required_columns, *self.required_columns})),
            chain={**self.formats, **rules.chain},
        )


def _orders_preference() -> list[Column]:
    return [lifecycle_completeness(ORDER_LIFECYCLE), F.col("order_purchase_timestamp")]


def _items_preference() -> list[Column]:
    return [-F.col("order_item_id"), F.col("shipping_limit_date")]


ORDERS = FeedSpec(
    process_id="pid02",
    table="order_feed",
    data_columns=(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    time_columns={"order_purchase_timestamp": "day_first"},
    event_time="order_purchase_timestamp",
    key_columns=("order_id",),
    required_columns=("order_id", "order_purchase_timestamp"),
    formats={"order_id": ("UPPER",)},
    preference=_orders_preference,
)

# Items are keyed on (order, item number) so every item of an order survives;
# the configured key alone (order id) keeps one item per order.
ORDER_ITEMS = FeedSpec(
    process_id="pid01",
    table="order_item_feed",
    data_columns=(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    time_columns={"shipping_limit_date": "iso"},
    event_time="shipping_limit_date",
    key_columns=("order_id", "order_item_id"),
    preference=_items_preference,
)

ORDER_ITEMS_BY_ORDER = FeedSpec(
    process_id="pid01",
    table="order_item_feed",
    data_columns=ORDER_ITEMS.data_columns,
    time_columns=ORDER_ITEMS.time_columns,
    event_time="shipping_limit_date",
    key_columns=None,
    preference=_items_preference,
)

FEEDS = {"pid02": ORDERS, "pid01": ORDER_ITEMS}


def feed_spec(feed: FeedConfig) -> FeedSpec:
    """The description of a configured feed; one that needs no exceptions follows from its control row."""
    if feed.process_id in FEEDS:
        return FEEDS[feed.process_id]
    if not feed.groupbykey:
        raise ValueError(f"feed {feed.process_id!r} names no time column to group by")
    return FeedSpec(
        process_id=feed.process_id, table="", data_columns=(), time_columns={feed.groupbykey: "any"}, event_time=feed.groupbykey
    )
