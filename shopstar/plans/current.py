"""Current tables: daily snapshots merged into one row per business key.

The daily exports repeat orders and lines with newer values.  A current table keeps, per
key, the row of the latest export (``run_date``) and, within that day, the row chosen by
file position.  The merge is an associative "pick one row per key" aggregation, so merging
days one at a time in increasing order, or all at once, gives the same table, and merging a
day again changes nothing.  Incremental merges feed the previous current table (which keeps
its winners' positions) back in with the new day's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.functions.calendar import parse_wall_clock
from shopstar.functions.numbers import as_long, parse_amount, parse_integer
from shopstar.functions.text import clean_text, split_descriptor
from shopstar.operators.dedup import pick_row
from shopstar.operators.pivot import latest_entries, merge_entries

# Raw staff-feed columns carried by the current order table's state.
_ORDER_STATE_COLUMNS = ("store_name", "staff_id", "staff_name", "total_value", "fecha", "post_status", "num_items", "is_virtual")
# Line metadata keys of the current line table, and the column each becomes.
CURRENT_LINE_KEYS = {
    "_product_id": "product_id",
    "_variation_id": "variation_id",
    "_qty": "quantity",
    "_line_total": "line_total",
    "_line_tax": "line_tax",
}


def order_snapshot_state(staff: DataFrame) -> DataFrame:
    """Candidate rows of the current order table: raw staff rows with an order id.

    Raw text is kept (cleaning and parsing happen once, on the winners); a column the
    feed lacks is carried as null.
    """

    def carried(name: str):
        if name not in staff.columns:
            return F.lit(None).cast("long" if name == "staff_id" else "string").alias(name)
        if name == "staff_id":
            return as_long(staff, name).alias(name)
        return F.col(name).cast("string").alias(name)

    return staff.select(
        as_long(staff, "order_id").alias("order_id"),
        "run_date",
        "line_no",
        *[carried(c) for c in _ORDER_STATE_COLUMNS],
    ).where(F.col("order_id").isNotNull())


def merge_order_state(state: DataFrame) -> DataFrame:
    """Reduce candidate rows to one per order: latest run_date, then smallest line_no."""
    return pick_row(
        state,
        ["order_id"],
        [F.col("run_date"), -F.col("line_no")],
        ["run_date", "line_no", *_ORDER_STATE_COLUMNS],
        largest=True,
    )


def merge_order_snapshot(current_state: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Upsert one or more days of raw staff rows into a current order state table."""
    incoming = order_snapshot_state(new_rows)
    if current_state is not None:
        incoming = current_state.unionByName(incoming)
    return merge_order_state(incoming)


def current_orders_detail(state: DataFrame) -> DataFrame:
    """Cleaned current orders, including the item count and virtual flag used by reports."""
    return state.select(
        "order_id",
        "run_date",
        clean_text("store_name").alias("store_name"),
        "staff_id",
        clean_text("staff_name").alias("staff_name"),
        parse_amount("total_value").alias("total_value"),
        parse_wall_clock("fecha").alias("order_timestamp"),
        F.col("post_status").alias("status"),
        parse_integer("num_items").alias("num_items"),
        "is_virtual",
    )


def current_orders(staff: DataFrame) -> DataFrame:
    """All staff-feed days merged into one row per order, cleaned (with report columns)."""
    return current_orders_detail(merge_order_state(order_snapshot_state(staff)))


def order_snapshot_merge(staff: DataFrame) -> DataFrame:
    """The current order table: one row per order from its latest export."""
    return current_orders(staff).select(
        "order_id", "run_date", "store_name", "staff_id", "staff_name", "total_value", "order_timestamp", "status"
    )


def merge_lines(current: DataFrame | None, items: DataFrame) -> DataFrame:
    """Merge days of order lines into the line state: one row per product line.

    Product lines have the type ``line_item`` exactly; the latest day wins, then the first
    row of its file.  The state keeps the position of the chosen row for later merges.
    """
    lines = items.where(F.col("order_item_type") == "line_item").select(
        as_long(items, "order_item_id").alias("order_item_id"),
        "run_date",
        "line_no",
        as_long(items, "order_id").alias("order_id"),
        F.col("order_item_name").cast("string").alias("raw_name"),
    ).where(F.col("order_item_id").isNotNull())
    return pick_row(
        lines if current is None else current.unionByName(lines),
        ["order_item_id"],
        [F.col("run_date"), -F.col("line_no")],
        ["run_date", "line_no", "order_id", "raw_name"],
        largest=True,
    )


def merge_line_meta(current: DataFrame | None, meta: DataFrame) -> DataFrame:
    """Merge days of line metadata into the metadata state: the latest raw value of each key."""
    rows = meta.select(
        as_long(meta, "order_item_id").alias("order_item_id"),
        "run_date",
        "line_no",
        clean_text(F.col("meta_key").cast("string")).alias("meta_key"),
        F.col("meta_value").cast("string").alias("meta_value"),
    ).where(F.col("order_item_id").isNotNull() & F.col("meta_value").isNotNull())
    new = latest_entries(rows, ["order_item_id"], "meta_key", "meta_value", ["run_date", "line_no"], CURRENT_LINE_KEYS)
    return new if current is None else merge_entries(current, new, ["order_item_id"])


def parse_line_meta(state: DataFrame) -> DataFrame:
    """The metadata state as typed columns; values are cleaned and parsed after the choice."""
    whole = [parse_integer(clean_text(f"{c}.value")).alias(c) for c in ("product_id", "variation_id", "quantity")]
    return state.select("order_item_id", *whole, *[parse_amount(f"{c}.value").alias(c) for c in ("line_total", "line_tax")])


def current_line_meta(meta: DataFrame) -> DataFrame:
    """Per item, the latest value of five metadata keys over all days."""
    return parse_line_meta(merge_line_meta(None, meta))


def current_lines_detail(items: DataFrame, meta: DataFrame) -> DataFrame:
    """Current product lines with their metadata and the raw descriptor (for reports)."""
    return lines_from_state(merge_lines(None, items), merge_line_meta(None, meta))


def lines_from_state(lines: DataFrame, meta: DataFrame) -> DataFrame:
    """The product lines that the merged line and metadata states describe."""
    return lines.join(parse_line_meta(meta), "order_item_id", "left").select(
        "order_item_id",
        "order_id",
        clean_text("raw_name").alias("name"),
        "product_id",
        "variation_id",
        "quantity",
        "line_total",
        "line_tax",
        "raw_name",
    )


def current_lines(items: DataFrame, meta: DataFrame) -> DataFrame:
    """The current product line table: one row per line item with quantities and amounts."""
    return current_lines_detail(items, meta).drop("raw_name")


def dim_product(lines_detail: DataFrame) -> DataFrame:
    """One row per (product_id, variation_id) with the descriptor parts of its first line."""
    groups = (
        lines_detail.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "variation_id")
        .agg(F.min_by("raw_name", "order_item_id").alias("raw_name"), F.count(F.lit(1)).alias("lines"))
    )
    name, colour, size = split_descriptor("raw_name")
    return groups.select("product_id", "variation_id", name.alias("name"), colour.alias("colour"), size.alias("size"), "lines")


def order_status_history(silver_posts: DataFrame) -> DataFrame:
    """Status periods per order across daily snapshots (a type-2 history).

    The day's status is that of the order's first row in the file.  Consecutive days with
    the same status form one period; a period ends on the first day of the next period.
    The window is partitioned by order, so each order's few snapshot days stay in one task.
    """
    from pyspark.sql.window import Window

    daily = pick_row(
        silver_posts.where(F.col("order_id").isNotNull()),
        ["order_id", "run_date"],
        [F.col("line_no")],
        ["post_status"],
    )
    w = Window.partitionBy("order_id").orderBy("run_date")
    first_day = F.lag("run_date").over(w).isNull()
    marked = daily.withColumn("starts", first_day | ~F.lag("post_status").over(w).eqNullSafe(F.col("post_status")))
    periods = marked.where("starts")
    wp = Window.partitionBy("order_id").orderBy("run_date")
    return periods.select(
        "order_id",
        F.col("run_date").alias("valid_from"),
        F.col("post_status").alias("status"),
        F.lead("run_date").over(wp).alias("valid_to"),
    ).withColumn("current", F.col("valid_to").isNull())


def merge_status_history(history: DataFrame | None, silver_posts_days: DataFrame) -> DataFrame:
    """Merge one or more new days of Silver posts into an existing status history.

    Each existing period contributes its first day and status; the new days are added and
    the periods are recomputed, which closes an open period when the status changes.
    """
    new_rows = silver_posts_days.select("run_date", "line_no", "order_id", "post_status")
    if history is not None:
        starts = history.select(
            F.col("valid_from").alias("run_date"), F.lit(0).cast("long").alias("line_no"), "order_id",
            F.col("status").alias("post_status"),
        )
        new_rows = starts.unionByName(new_rows.join(starts.select("order_id", "run_date"), ["order_id", "run_date"], "left_anti"))
    return order_status_history(new_rows)
