"""View-to-cart-to-purchase conversion funnel and abandoned cart detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.times import MINUTE_S
from eventlens.operators.sequences import TIMEOUT, SequencePattern, match_sequence
from eventlens.plans.shop.views import BUY, CART, VIEW, is_behavior, read_history
from eventlens.sources import BEHAVIOR, Source, schemas
from eventlens.streaming import StreamRun, replay, start_matching, streaming_job

ABANDONED_OUTPUT = "abandoned"
PURCHASE_DEADLINE_S = 15 * MINUTE_S

_USER_ITEM_KEY = ("user_id", "item_id")
_EVENT_COLUMNS = (*_USER_ITEM_KEY, "seq", "behavior", "epoch_s")


def compute_funnel(events: DataFrame, within_s: int = PURCHASE_DEADLINE_S) -> DataFrame:
    """Count each item's views and how many reach the cart and purchase steps within ``within_s``.

    Intervening events are ignored, and one cart or purchase event may match several views.
    """
    steps = {
        "view": is_behavior(VIEW),
        "cart": is_behavior(CART),
        "buy": is_behavior(BUY),
    }
    pattern = SequencePattern(
        _USER_ITEM_KEY, steps, within_s, strict=False, has_copies=True
    )
    attempts = match_sequence(events.select(*_EVENT_COLUMNS), pattern)
    return attempts.groupBy("item_id").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("steps_matched") >= 2).alias("reached_cart"),
        F.count_if(F.col("steps_matched") >= 3).alias("reached_buy"),
    )


def view_cart_buy_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's funnel over the stored history, with a 15-minute conversion window."""
    return compute_funnel(read_history(spark, data_dir))


@streaming_job
def start_abandoned_carts(
    run: StreamRun, source: Source, *, within_s: int = PURCHASE_DEADLINE_S
) -> StreamingQuery:
    """Write add-to-cart events with no purchase within ``within_s`` to the ``abandoned`` output.

    An abandoned cart is emitted once event time reaches its deadline.
    """

    def select_abandoned(attempts: DataFrame) -> DataFrame:
        return attempts.filter(F.col("status") == TIMEOUT).select(
            F.col("cart.seq").alias("cart_seq"),
            *_USER_ITEM_KEY,
            F.col("cart.epoch_s").alias("cart_s"),
            (F.col("cart.epoch_s") + within_s).alias("deadline_s"),
        )

    steps = {"cart": is_behavior(CART), "buy": is_behavior(BUY)}
    pattern = SequencePattern(_USER_ITEM_KEY, steps, within_s, strict=False)
    events = run.read_events(source, BEHAVIOR, schemas.NUMBERED_LINES).select(
        *_EVENT_COLUMNS
    )
    return start_matching(run, events, pattern, {ABANDONED_OUTPUT: select_abandoned})


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that were added to a cart but not purchased within 15 minutes."""
    run = replay(spark, data_dir, start_abandoned_carts, BEHAVIOR.feed)
    return run.table(ABANDONED_OUTPUT).read()
