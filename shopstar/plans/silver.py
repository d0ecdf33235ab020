"""Silver tables: typed, cleaned copies of each day's raw export rows.

Each builder is one projection (plus one filter or one aggregation) over a Bronze or raw
feed DataFrame that carries ``run_date`` and the row's file position ``line_no``.  Input
columns may be text (a CSV-fed Bronze) or already typed (a Parquet feed); both are handled.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopstar.functions.calendar import parse_wall_clock
from shopstar.functions.numbers import as_amount, as_long, parse_amount, parse_integer
from shopstar.functions.text import clean_text, split_descriptor
from shopstar.operators.pivot import pivot_latest

log = logging.getLogger(__name__)

# Line metadata keys kept in Silver, and the column each becomes.
ITEMMETA_COLUMNS = {
    "_product_id": "product_id",
    "_variation_id": "variation_id",
    "_qty": "quantity",
    "_line_total": "line_total",
    "_line_tax": "line_tax",
    "_line_subtotal": "line_subtotal",
    "_line_subtotal_tax": "line_subtotal_tax",
}
ITEMMETA_INTEGERS = ("product_id", "variation_id", "quantity")
ITEMMETA_AMOUNTS = ("line_subtotal", "line_subtotal_tax", "line_tax", "line_total")

STAFF_REQUIRED = ("order_id", "store_name", "staff_id", "staff_name", "num_items", "total_value", "fecha", "post_date")
POSITION = ("run_date", "line_no")

# The columns each export is known to have.  Any other column is new: Silver passes it on.
EXPORT_COLUMNS = {
    "order_items": ("order_item_id", "order_item_name", "order_item_type", "order_id"),
    "orders_with_staff_assignment": (
        "order_id_x", "order_id_y", "order_id", "ID", "store_name", "staff_id", "staff_name", "num_items", "total_value",
        "fecha", "post_date", "post_author", "post_title", "post_content", "post_status", "post_type", "is_virtual",
    ),
    "post_with_hours": (
        "ID", "post_date", "post_modified", "post_title", "post_status", "post_type", "post_content", "post_excerpt",
        "post_parent", "guid", "to_ping", "pinged", "post_content_filtered", "post_mime_type", "comment_status", "ping_status",
    ),
}


def with_new_columns(silver: DataFrame, feed: DataFrame, dataset: str, columns: list[Column]) -> DataFrame:
    """Select a Silver table's own ``columns``, then the feed's new ones as unchanged text.

    A new column whose name the table already has is called ``source_<name>``.  The origin that a
    feed with lineage carries stays with its row.
    """
    own = silver.select(*columns).columns
    taken = {c.lower() for c in own}
    known = {c.lower() for c in (*EXPORT_COLUMNS[dataset], *POSITION, "_origin")}
    new = [c for c in feed.columns if c.lower() not in known]
    named = [F.col(f"`{c}`").cast("string").alias(f"source_{c}" if c.lower() in taken else c) for c in new]
    return silver.select(*columns, *named, *[c for c in feed.columns if c == "_origin"])


def require_columns(df: DataFrame, required, table: str) -> None:
    """Fail before any work when a required input column is missing, naming every one."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing required column(s): {', '.join(missing)}")


def _text(df: DataFrame, name: str):
    return F.col(name) if isinstance(df.schema[name].dataType, StringType) else F.col(name).cast("string")


def _wall_clock(df: DataFrame, name: str):
    if isinstance(df.schema[name].dataType, StringType):
        return parse_wall_clock(F.col(name))
    return F.col(name).try_cast("timestamp_ntz")


def silver_order_items(items: DataFrame) -> DataFrame:
    """Order lines with typed ids and the descriptor split into name, colour and size.

    Every row is kept (repeats and non-product lines too); ``order_item_type`` is dropped
    without filtering on it.
    """
    require_columns(items, (*POSITION, "order_item_id", "order_item_name", "order_id"), "order_items")
    name, colour, size = split_descriptor(_text(items, "order_item_name"))
    columns = [
        F.col("run_date"),
        F.col("line_no"),
        as_long(items, "order_item_id").alias("order_item_id"),
        as_long(items, "order_id").alias("order_id"),
        name.alias("order_item_name"),
        colour.alias("order_item_color"),
        size.alias("order_item_size"),
    ]
    return with_new_columns(items, items, "order_items", columns)


def _metadata_key(meta: DataFrame) -> Column:
    """The cleaned key; most rows hold a kept key as it is, which needs no cleaning."""
    key = _text(meta, "meta_key")
    return F.when(key.isin(list(ITEMMETA_COLUMNS)), key).otherwise(clean_text(key))


def is_line_metadata(meta: DataFrame) -> Column:
    """Whether a metadata row has an item id, a value and one of the kept keys."""
    kept = _metadata_key(meta).isin(list(ITEMMETA_COLUMNS))
    return F.coalesce(kept & F.col("order_item_id").isNotNull() & F.col("meta_value").isNotNull(), F.lit(False))


def silver_order_itemmeta(meta: DataFrame) -> DataFrame:
    """Line metadata pivoted to one row per (run_date, order_item_id).

    Keys and values are whitespace-cleaned, seven keys are kept (case-sensitive), rows
    without an item id or value are dropped, and for each key the value on the greatest
    ``line_no`` of the day wins before it is parsed, so a later junk value beats an earlier
    number and ends as null.
    """
    require_columns(meta, (*POSITION, "order_item_id", "meta_key", "meta_value"), "order_itemmeta")
    present = meta.where(F.col("order_item_id").isNotNull() & F.col("meta_value").isNotNull())
    # One file a day feeds this table, so its name and load time are the same for all rows of a key.
    source = [F.col(f"_origin.{c}").alias(c) for c in ("source_file", "ingestion_timestamp") if "_origin" in meta.columns]
    keyed = present.select(
        "run_date",
        "line_no",
        as_long(meta, "order_item_id").alias("order_item_id"),
        _metadata_key(meta).alias("meta_key"),
        # A column of its own: parsing refers to the text many times, and would clean it each time.
        clean_text(_text(meta, "meta_value")).alias("text"),
        *source,
    ).where(F.col("meta_key").isin(list(ITEMMETA_COLUMNS)))
    # Values are parsed first: numbers are aggregated in place, texts would have to be sorted.
    text, integers = F.col("text"), [raw for raw, name in ITEMMETA_COLUMNS.items() if name in ITEMMETA_INTEGERS]
    is_integer = F.col("meta_key").isin(integers)
    parsed = keyed.withColumns(
        {"integer": F.when(is_integer, parse_integer(text)), "amount": F.when(~is_integer, parse_amount(text))}
    )
    values = {raw: "integer" if raw in integers else "amount" for raw in ITEMMETA_COLUMNS}
    keys = ["run_date", "order_item_id", *(["source_file", "ingestion_timestamp"] if source else [])]
    last = {"source_line": F.max("line_no")} if source else {}
    wide = pivot_latest(parsed, keys, "meta_key", values, F.col("line_no"), ITEMMETA_COLUMNS, last)
    origin = [F.struct("source_line", "source_file", "ingestion_timestamp").alias("_origin")] if source else []
    return wide.select("run_date", "order_item_id", *ITEMMETA_AMOUNTS, "product_id", "quantity", "variation_id", *origin)


def silver_staff_assignment(staff: DataFrame) -> DataFrame:
    """Staff assignment rows, typed and cleaned; no row is filtered or deduplicated.

    ``fecha`` is the order time and ``post_date`` the assignment time (parsed into
    ``assignment_timestamp`` and also kept raw).  Names are whitespace-cleaned with case
    kept.  The redundant order id copies are dropped here; their agreement is reported
    separately and never repairs ``order_id``.
    """
    require_columns(staff, (*POSITION, *STAFF_REQUIRED), "orders_with_staff_assignment")
    columns = [
        F.col("run_date"),
        F.col("line_no"),
        as_long(staff, "order_id").alias("order_id"),
        clean_text(_text(staff, "store_name")).alias("store_name"),
        as_long(staff, "staff_id").alias("staff_id"),
        clean_text(_text(staff, "staff_name")).alias("staff_name"),
        as_long(staff, "num_items").alias("num_items"),
        as_amount(staff, "total_value").alias("total_value"),
        _wall_clock(staff, "fecha").alias("fecha"),
        _wall_clock(staff, "post_date").alias("assignment_timestamp"),
        _text(staff, "post_date").alias("post_date"),
    ]
    return with_new_columns(staff, staff, "orders_with_staff_assignment", columns)


def observe_id_agreement(staff: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a metric counting rows whose order id copies disagree with ``order_id``.

    The metric is collected by whatever action runs the returned DataFrame (for example
    the Silver write), so the check costs no extra pass; call :func:`warn_id_agreement`
    after that action.
    """
    obs = Observation("order_id_agreement")
    exprs = [F.count(F.lit(1)).alias("rows")]
    for copy in ("order_id_x", "order_id_y"):
        if copy in staff.columns:
            exprs.append(F.count_if(~as_long(staff, copy).eqNullSafe(as_long(staff, "order_id"))).alias(copy))
    return staff.observe(obs, *exprs), obs


def warn_id_agreement(obs: Observation) -> dict:
    """Log a warning when the observed order id copies disagree; returns the counts."""
    try:
        metrics = obs.get
    except Exception:  # the observed plan produced no metrics (for example, no rows were written)
        log.info("order id agreement: no metrics observed")
        return {}
    bad = {k: v for k, v in metrics.items() if k != "rows" and v}
    if bad:
        log.warning("order id copies disagree with order_id: %s (of %s rows)", bad, metrics.get("rows"))
    return metrics


def silver_posts(posts: DataFrame) -> DataFrame:
    """Shop orders from the posts dump: ``post_type`` exactly ``shop_order``, repeats kept.

    The equality filter is on a raw column, so it is pushed down to the Parquet scan.
    """
    require_columns(posts, (*POSITION, "ID", "post_type", "post_date", "post_title", "post_status"), "post_with_hours")
    columns = [
        F.col("run_date"),
        F.col("line_no"),
        as_long(posts, "ID").alias("order_id"),
        _text(posts, "post_date").alias("post_date"),
        _wall_clock(posts, "post_date").alias("order_timestamp"),
        clean_text(_text(posts, "post_title")).alias("post_title"),
        clean_text(_text(posts, "post_status")).alias("post_status"),
    ]
    return with_new_columns(posts.where(F.col("post_type") == "shop_order"), posts, "post_with_hours", columns)
