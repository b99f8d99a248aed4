"""What happens one after the other: pages within a session, purchases and their outcome,
names of a user; and what happens together: products viewed in one session.

One session or user can hold a large share of all rows. So rows are never gathered by key:
the next row comes from ranges of the sorted rows (``with_next_row``), and a session's
product pairs are made block by block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart import DEFAULT_HOST
from clickmart.functions.expressions import page_type, percent
from clickmart.operators.keys import dense_number, with_next_row
from clickmart.operators.reports import product_number
from clickmart.sources.feed import LOAD_COLUMNS
from clickmart.sources.tables import ensure_checkpoint_dir

OUTCOMES = ("success", "cancel", "fail")
BLOCK_PRODUCTS = 1000


def session_steps(events: DataFrame) -> DataFrame:
    """The events of every session that have a time, each once: of rows that a repeated
    load stored again, the one with the lowest ``seq`` stays."""
    timed = events.where(F.col("session").isNotNull() & F.col("event_timestamp").isNotNull())
    return timed.groupBy(*LOAD_COLUMNS).agg(F.min("seq").alias("seq"))


def page_transitions(events: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """How often each page type follows another within a session; the next page is null
    where a session ends. ``share`` is in percent of all steps from a page."""
    pages = session_steps(events).select("session", "event_timestamp", "seq", page_type("url", host).alias("from_page"))
    steps = with_next_row(pages, "session", ["event_timestamp", "seq"], ["from_page"])
    counts = steps.groupBy("from_page", F.col("next_from_page").alias("to_page")).agg(F.count(F.lit(1)).alias("transitions")).checkpoint()
    totals = counts.groupBy("from_page").agg(F.sum("transitions").alias("total"))
    return counts.join(totals, "from_page").select("from_page", "to_page", "transitions", percent(F.col("transitions"), F.col("total")).alias("share"))


def build_orders(events: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Each purchase event with its product and, if the session's next event is a payment
    outcome, that outcome and its time."""
    rows = session_steps(events).select("session", "event_timestamp", "seq", "user_id", "url", "event_type")
    steps = with_next_row(rows, "session", ["event_timestamp", "seq"], ["event_type", "event_timestamp"])
    decided = F.col("next_event_type").isin(*OUTCOMES)
    return steps.where(F.col("event_type") == "purchase").select(
        F.col("seq").alias("order_seq"),
        "session",
        F.col("user_id").cast("long"),
        product_number(F.col("url"), host).alias("product"),
        F.col("event_timestamp").alias("ordered_at"),
        F.when(decided, F.col("next_event_type")).alias("outcome"),
        F.when(decided, F.col("next_event_timestamp")).alias("outcome_at"),
    )


def user_name_history(events: DataFrame) -> DataFrame:
    """Which name each user id carried from when to when. A name that comes back after
    another one starts a new version; the latest version has no end."""
    ensure_checkpoint_dir(events.sparkSession)
    rows = events.where(F.col("user_id").isNotNull() & F.col("user_name").isNotNull() & F.col("event_timestamp").isNotNull())
    rows = rows.select(F.col("user_id").cast("long").alias("user_id"), "user_name", "event_timestamp", "seq")
    order = ["event_timestamp", "seq"]
    # A period starts with a user's first row, and wherever the next row has another name.
    first = rows.groupBy("user_id").agg(F.min_by(F.struct("user_name", *order), F.struct(*order)).alias("first")).select("user_id", "first.*")
    steps = with_next_row(rows, "user_id", order, ["user_name", *order])
    renamed = steps.where(F.col("next_user_name") != F.col("user_name"))
    starts = first.unionByName(renamed.select("user_id", *[F.col(f"next_{c}").alias(c) for c in ("user_name", *order)]))

    numbered = dense_number(starts, [F.col("user_id"), *map(F.col, order)], id_col="place")
    periods = with_next_row(numbered, "user_id", order, ["event_timestamp"]).checkpoint()
    # Places run through all users, so a user's first place gives the versions.
    begins = periods.groupBy("user_id").agg(F.min("place").alias("begin")).checkpoint()
    return periods.join(begins, "user_id").select(
        "user_id",
        (F.col("place") - F.col("begin") + 1).alias("version"),
        "user_name",
        F.col("event_timestamp").alias("valid_from"),
        F.col("next_event_timestamp").alias("valid_to"),
    )


def products_viewed_together(events: DataFrame, host: str = DEFAULT_HOST, block: int = BLOCK_PRODUCTS) -> DataFrame:
    """Pairs of products clicked in the same session: in how many sessions, and how much more
    often than if views were independent (``lift``).

    A session with very many products is cut into blocks of about ``block`` products, and
    each pair of blocks is joined on its own.
    """
    ensure_checkpoint_dir(events.sparkSession)
    clicks = events.where(F.col("session").isNotNull() & (F.col("event_type") == "click"))
    views = clicks.select("session", product_number(F.col("url"), host).alias("product")).where("product IS NOT NULL").distinct().checkpoint()
    blocks = views.groupBy("session").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks")).checkpoint()

    own = views.join(blocks, "session").withColumn("own", F.pmod(F.xxhash64("product"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    placed = own.select("session", "product", "own", other)
    placed = placed.select("session", "product", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    where = ["session", "low", "high"]
    partner = placed.select(*where, F.col("product").alias("product_b"), F.col("own").alias("own_b"))
    # Products of one block also meet where it is paired with others, but count only once.
    once = (F.col("own") != F.col("own_b")) | (F.col("low") == F.col("high"))
    pairs = placed.join(partner, where).where(once & (F.col("product") < F.col("product_b")))
    together = pairs.groupBy(F.col("product").alias("product_a"), "product_b").agg(F.count(F.lit(1)).alias("sessions"))

    alone = views.groupBy("product").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = F.broadcast(blocks.agg(F.count(F.lit(1)).alias("total")))
    for side in ("a", "b"):
        together = together.join(alone.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")), f"product_{side}")
    expected = F.col("n_a").cast("double") * F.col("n_b")
    return together.crossJoin(total).select("product_a", "product_b", "sessions", (F.col("sessions").cast("double") * F.col("total") / expected).alias("lift"))
