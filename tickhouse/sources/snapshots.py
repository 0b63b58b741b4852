"""Landed market-data responses turned into typed ticks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse.functions.expressions import STRICT_JSON, epoch_seconds, json_number, json_text
from tickhouse.functions.schemas import END_MARK

TICK_COLUMNS = ("snapshot_id", "fetched_at", "coin_id", "price", "volume_24h", "timestamp")
EXTRA_FIELDS = ("market_cap", "price_change_percentage_24h")


def snapshot_to_ticks(snapshots: DataFrame, extra_fields: bool = False) -> DataFrame:
    """One tick per element of each successful response, stamped with the fetch time.

    Only status 200 with a body that is one well-formed JSON array gives rows; a failed
    request, an error object, an empty array, a truncated body or text behind the array gives none.
    A field that is missing or of the wrong type (a quoted number) is null in that tick only, and an
    element that is no object, or that repeats a key, gives a tick of nulls. Rows with equal ``snapshot_id`` are one response
    and count once. ``extra_fields`` adds market cap and 24-hour price change.

    Each body is reduced to its few fields where it is read, so the large texts are never
    shuffled to remove copies. On a stream, copies are dropped across micro-batches by a state store
    that holds one id per response seen; use the RocksDB state store for long runs.
    """
    fields = {"price": "current_price", "volume_24h": "total_volume"} | ({f: f for f in EXTRA_FIELDS} if extra_fields else {})

    def tick(element: Column) -> Column:
        value = lambda name: F.try_variant_get(element, f"$.{name}", "variant")
        return F.struct(json_text(value("id")).alias("coin_id"), *[json_number(value(f)).alias(n) for n, f in fields.items()])

    # The reader stops at the end of the first value, so a marker behind the body shows that it is whole.
    # Elements are parsed one by one, so that one with a repeated key costs no other.
    framed = F.concat(F.lit("["), "body", F.lit(f',["{END_MARK}"]]'))
    parts = F.from_json(framed, "array<array<string>>", STRICT_JSON)
    landed = snapshots.where((F.col("http_status") == 200) & F.col("body").isNotNull())
    bodies = landed.select("snapshot_id", "fetched_at", F.inline(F.array(F.struct(parts.alias("parts")))))
    ended = F.get(F.get("parts", F.lit(1)), F.lit(0)) == END_MARK
    whole = bodies.where((F.size("parts") == 2) & ended & (F.size(F.get("parts", F.lit(0))) > 0))
    small = whole.select("snapshot_id", "fetched_at", F.transform(F.transform(F.get("parts", F.lit(0)), F.try_parse_json), tick).alias("ticks"))
    ticks = small.dropDuplicates(["snapshot_id"]).select("snapshot_id", "fetched_at", F.inline("ticks"))
    return ticks.select(
        "snapshot_id", "fetched_at", "coin_id", "price", "volume_24h", epoch_seconds("fetched_at").alias("timestamp"),
        *(EXTRA_FIELDS if extra_fields else ()),
    )
