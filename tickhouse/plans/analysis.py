"""Batch jobs that clean, repair and study the market tables: ``job(spark, data_dir) -> DataFrame``.

Each job reads whole tables of the folder. The SQL constants state in DuckDB, over the same tables, what
the job of the same name returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.functions.coins import WORKER_THRESHOLD
from tickhouse.operators import arrivals, ingest, markets, metrics, repair
from tickhouse.plans.queries import GOLD_CTE, _volatility, silver, stored_gold_flat, tick_records, windows_sql
from tickhouse.session import run_dir
from tickhouse.sources.snapshots import snapshot_to_ticks
from tickhouse.sources.tables import load_table
from tickhouse.sources.versions import read_days, replace_days


def clean_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold with price changes and volatility, from clean Silver; rejected messages go to a quarantine table.

    All three tables are written. A message that was sent again changes nothing in Gold.
    """
    path = run_dir(spark, "clean_medallion")
    clean, _ = ingest.write_clean_ticks(tick_records(spark, data_dir), path)
    metrics.window_metrics(clean).write.parquet(f"{path}/windows")
    gold = metrics.with_price_change(metrics.flatten_windows(spark.read.parquet(f"{path}/windows")))
    gold.write.parquet(f"{path}/gold")
    return spark.read.parquet(f"{path}/gold")


def gold_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gold windows that late ticks belong to, before and after their repair in the stored table.

    The stored table is Gold as the live stream leaves it, without the ticks that came too late.
    """
    root = run_dir(spark, "gold_late_repair")
    repair.arrived_ticks(tick_records(spark, data_dir)).write.parquet(f"{root}/ticks")
    ticks = spark.read.parquet(f"{root}/ticks")
    live = metrics.flatten_windows(metrics.window_metrics(ticks.where(~repair.is_late())))
    replace_days(live, f"{root}/gold", repair.window_day())
    return repair.repair_gold(ticks.where(repair.is_late()), ticks, f"{root}/gold")


def gold_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of Gold after its holes were filled with prices from landed market-data responses."""
    root = run_dir(spark, "gold_snapshot_backfill")
    replace_days(stored_gold_flat(spark, data_dir), f"{root}/gold", repair.window_day())
    ticks = snapshot_to_ticks(load_table(spark, data_dir, "snapshots")).where("coin_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)")
    before = read_days(spark, f"{root}/gold", repair.GOLD_FLAT)
    added = repair.fill_gold(ticks.withColumnRenamed("fetched_at", "api_timestamp"), f"{root}/gold")
    source = lambda rows, name: rows.select(*metrics.FLAT_COLUMNS, F.lit(name).alias("source"))
    return source(before, "topic").unionByName(source(added, "snapshot"))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coin's current price, and its change, high, low and volume over the last day."""
    return markets.market_overview(stored_gold_flat(spark, data_dir), silver(spark, data_dir), load_table(spark, data_dir, "coins"))


def alert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every logged alert, how far the coin's price moved in the next hour."""
    return markets.alert_outcomes(load_table(spark, data_dir, "alert_log"), stored_gold_flat(spark, data_dir))


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation of the hourly returns of coins that some watchlist lists together."""
    return markets.watchlist_correlations(stored_gold_flat(spark, data_dir), load_table(spark, data_dir, "watchlists"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of more than five minutes in which a coin sent no ticks, and how busy the feed was."""
    return arrivals.feed_outages(silver(spark, data_dir))


def alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each coin, the threshold at which it would have sent at most five alerts a day."""
    judged = metrics.with_volatility(stored_gold_flat(spark, data_dir))
    return markets.alert_thresholds(judged, alerts_per_day=5, current=WORKER_THRESHOLD)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks whose price is more than 2 percent off the coin's median of the hour."""
    return markets.price_outliers(silver(spark, data_dir))


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields, of which types, the messages of each day carry."""
    return arrivals.message_fields(tick_records(spark, data_dir))


# Expected results in DuckDB SQL ----------------------------------------------------------

_VALID = "coin_is_text AND coin_id IS NOT NULL AND ts_us IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)"

CLEAN_MEDALLION_SQL = f"""WITH {GOLD_CTE},
clean AS (
  SELECT s.coin_id, s.ts_us, s.price
  FROM silver_fields s JOIN tick_records t USING ("partition", "offset")
  WHERE {_VALID}
  QUALIFY row_number() OVER (PARTITION BY s.coin_id, s.ts_us ORDER BY t.timestamp, "partition", "offset") = 1
),
windows AS ({windows_sql("clean")}),
changes AS (SELECT *, lag(avg_price) OVER (PARTITION BY coin_id ORDER BY ws_us) AS prev FROM windows)
SELECT ws_us / 1e6 AS window_start, ws_us / 1e6 + 60 AS window_end, coin_id, avg_price, min_price, max_price,
       avg_price - prev AS price_change,
       CASE WHEN prev <> 0 THEN (avg_price - prev) / prev * 100 END AS price_change_pct, {_volatility()} AS volatility
FROM changes"""

GOLD_LATE_REPAIR_SQL = f"""WITH {GOLD_CTE},
arrived AS (
  SELECT s.*, epoch_us(t.timestamp) > ts_us - (((ts_us % 60000000) + 60000000) % 60000000) + 90000000 AS late
  FROM silver_fields s JOIN tick_records t USING ("partition", "offset") WHERE ts_us IS NOT NULL
),
on_time AS (SELECT * FROM arrived WHERE NOT late),
live AS ({windows_sql("on_time")}),
hit AS (
  SELECT ts_us - (((ts_us % 60000000) + 60000000) % 60000000) AS ws_us, coin_id, count(*) AS late_ticks
  FROM arrived WHERE late GROUP BY ALL
)
SELECT g.ws_us / 1e6 AS window_start, g.ws_us / 1e6 + 60 AS window_end, g.coin_id, late_ticks, live.ws_us IS NOT NULL AS existed,
       live.avg_price AS old_avg_price, live.min_price AS old_min_price, live.max_price AS old_max_price,
       g.avg_price, g.min_price, g.max_price
FROM hit JOIN gold_us g ON g.ws_us = hit.ws_us AND g.coin_id IS NOT DISTINCT FROM hit.coin_id
LEFT JOIN live ON g.ws_us = live.ws_us AND g.coin_id IS NOT DISTINCT FROM live.coin_id"""

MARKET_OVERVIEW_SQL = f"""WITH {GOLD_CTE},
seen AS (
  SELECT *, (SELECT max(window_end) FROM gold_flat) AS now FROM gold_flat
  WHERE coin_id IS NOT NULL AND avg_price IS NOT NULL AND NOT isnan(avg_price)
),
prices AS (
  SELECT coin_id, arg_max(avg_price, window_end) FILTER (window_end > now - 86400) AS price,
    arg_max(avg_price, window_end) FILTER (window_end <= now - 86400) AS p,
    max(max_price) FILTER (window_end > now - 86400) AS high_24h, min(min_price) FILTER (window_end > now - 86400) AS low_24h
  FROM seen GROUP BY coin_id
),
volumes AS (
  SELECT coin_id, volume_24h FROM silver_fields
  WHERE volume_24h IS NOT NULL AND NOT isnan(volume_24h) AND ts_us < (SELECT max(window_end) * 1000000 FROM gold_flat)
  QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY ts_us DESC, volume_24h DESC) = 1
)
SELECT prices.coin_id, name, symbol, price, CASE WHEN p <> 0 THEN (price - p) / p * 100 END AS change_24h_pct, high_24h, low_24h, volume_24h
FROM prices LEFT JOIN coins ON prices.coin_id = coins.coin_id LEFT JOIN volumes ON prices.coin_id = volumes.coin_id
WHERE price IS NOT NULL"""

ALERT_OUTCOMES_SQL = f"""WITH {GOLD_CTE}
SELECT a._id, a.coin_id, a.timestamp, a.volatility, count(g.window_start) AS windows,
  arg_max(g.avg_price, g.window_start) AS after_price, max(g.max_price) AS high_after, min(g.min_price) AS low_after,
  CASE WHEN a.avg_price <> 0 AND NOT isnan(a.avg_price)
       THEN (arg_max(g.avg_price, g.window_start) - a.avg_price) / a.avg_price * 100 END AS change_pct
FROM alert_log a LEFT JOIN gold_flat g ON g.coin_id = a.coin_id AND g.avg_price IS NOT NULL AND NOT isnan(g.avg_price)
  AND g.window_start * 1000000 >= epoch_us(a.timestamp) AND g.window_end * 1000000 <= epoch_us(a.timestamp) + 3600000000
GROUP BY a._id, a.coin_id, a.timestamp, a.volatility, a.avg_price"""

WATCHLIST_CORRELATIONS_SQL = f"""WITH {GOLD_CTE},
hours AS (
  SELECT coin_id, floor(window_start / 3600) AS hour, arg_max(avg_price, window_start) AS price
  FROM gold_flat WHERE coin_id IS NOT NULL AND avg_price IS NOT NULL AND NOT isnan(avg_price) AND avg_price <> 0 GROUP BY ALL
),
returns AS (
  SELECT b.coin_id, b.hour, b.price / a.price - 1 AS r FROM hours a JOIN hours b ON a.coin_id = b.coin_id AND a.hour + 1 = b.hour
),
pairs AS (
  SELECT DISTINCT a.coin_id AS coin_a, b.coin_id AS coin_b FROM watchlists a JOIN watchlists b
  ON a.watchlist_id = b.watchlist_id AND a.coin_id < b.coin_id
),
matched AS (SELECT coin_a, coin_b, a.r AS x, b.r AS y FROM pairs JOIN returns a ON a.coin_id = coin_a JOIN returns b ON b.coin_id = coin_b AND a.hour = b.hour)
SELECT coin_a, coin_b, count(x) AS hours, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM pairs LEFT JOIN matched USING (coin_a, coin_b) GROUP BY ALL"""

FEED_OUTAGES_SQL = f"""WITH {GOLD_CTE},
times AS (SELECT ts_us, count(*) AS n FROM silver_fields WHERE ts_us IS NOT NULL GROUP BY ts_us),
so_far AS (SELECT ts_us, sum(n) OVER (ORDER BY ts_us) AS upto, sum(n) OVER (ORDER BY ts_us) - n AS before FROM times),
ticks AS (
  SELECT coin_id, ts_us, lag(ts_us) OVER (PARTITION BY coin_id ORDER BY ts_us) AS from_us
  FROM (SELECT DISTINCT coin_id, ts_us FROM silver_fields WHERE ts_us IS NOT NULL AND coin_id IS NOT NULL)
)
SELECT coin_id, timezone('UTC', make_timestamp(from_us)) AS silent_from, timezone('UTC', make_timestamp(ticks.ts_us)) AS silent_until,
       (ticks.ts_us - from_us) / 1e6 AS silence_s, CAST(b.before - a.upto AS BIGINT) AS other_ticks
FROM ticks JOIN so_far a ON a.ts_us = from_us JOIN so_far b ON b.ts_us = ticks.ts_us
WHERE ticks.ts_us - from_us > 300000000"""

GOLD_SNAPSHOT_BACKFILL_SQL = f"""WITH {GOLD_CTE},
responses AS (
  SELECT fetched_at, CAST(CASE WHEN json_valid(body) THEN body END AS JSON) AS body
  FROM (SELECT snapshot_id, any_value(fetched_at) AS fetched_at, any_value(body) AS body FROM snapshots WHERE http_status = 200 GROUP BY snapshot_id)
),
elements AS (SELECT fetched_at, unnest(CASE WHEN json_type(body) = 'ARRAY' THEN CAST(body AS JSON[]) END) AS e FROM responses),
landed AS (
  SELECT epoch_us(fetched_at) AS ts_us, CASE WHEN json_type(e, '$.id') = 'VARCHAR' THEN json_extract_string(e, '$.id') END AS coin_id,
    CASE WHEN json_type(e, '$.current_price') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(e, '$.current_price') AS DOUBLE) END AS price
  FROM elements
),
offered AS (SELECT * FROM landed WHERE coin_id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)),
windows AS ({windows_sql("offered")})
SELECT window_start, window_end, coin_id, avg_price, min_price, max_price, 'topic' AS source FROM gold_flat
UNION ALL
SELECT ws_us / 1e6, ws_us / 1e6 + 60, coin_id, avg_price, min_price, max_price, 'snapshot' FROM windows
WHERE NOT EXISTS (SELECT 1 FROM gold_us g WHERE g.ws_us = windows.ws_us AND g.coin_id = windows.coin_id)"""

ALERT_THRESHOLDS_SQL = f"""WITH {GOLD_CTE},
budget AS (SELECT floor(5 * (max(window_end) - min(window_start)) / 86400) AS b FROM gold_flat),
judged AS (
  SELECT coin_id, abs(volatility) AS v, row_number() OVER (PARTITION BY coin_id ORDER BY abs(volatility) DESC) AS place
  FROM gold_vol WHERE coin_id IS NOT NULL AND volatility IS NOT NULL AND NOT isnan(volatility)
),
chosen AS (SELECT coin_id, coalesce(max(v) FILTER (place = b + 1), 0) AS threshold FROM judged, budget GROUP BY coin_id)
SELECT coin_id, count(*) AS windows, threshold, count(*) FILTER (v > threshold) AS alerts, count(*) FILTER (v > {WORKER_THRESHOLD}) AS alerts_now
FROM judged JOIN chosen USING (coin_id) GROUP BY coin_id, threshold"""

PRICE_OUTLIERS_SQL = f"""WITH {GOLD_CTE},
ticks AS (
  SELECT DISTINCT coin_id, ts_us, price, ts_us // 3600000000 AS hour FROM silver_fields
  WHERE coin_id IS NOT NULL AND ts_us IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
),
usual AS (SELECT coin_id, hour, quantile_cont(price, 0.5) AS usual_price FROM ticks GROUP BY ALL HAVING count(*) >= 5)
SELECT coin_id, timezone('UTC', make_timestamp(ts_us)) AS api_timestamp, price, usual_price,
       (price - usual_price) / usual_price * 100 AS deviation_pct
FROM ticks JOIN usual USING (coin_id, hour) WHERE usual_price > 0 AND abs((price - usual_price) / usual_price * 100) > 2"""


MESSAGE_FIELDS_SQL = """WITH messages AS (
  SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day,
    CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN CAST(v AS JSON) END END AS j
  FROM (SELECT timestamp, decode(value) AS v FROM tick_records)
),
fields AS (SELECT day, unnest(map_entries(CAST(j AS MAP(VARCHAR, JSON)))) AS e FROM messages WHERE j IS NOT NULL)
SELECT day, e.key AS field, CASE coalesce(json_type(e.value), 'NULL')
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type, count(*) AS messages
FROM fields GROUP BY ALL
UNION ALL
SELECT day, NULL, 'invalid', count(*) FROM messages WHERE j IS NULL GROUP BY day"""
