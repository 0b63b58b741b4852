"""Batch jobs over a folder of tables, one function per job: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds one Parquet table per name (``tick_records``, ``snapshots``, ``alert_log``,
``coins``, ``watchlists``). Every job reads whole tables; Gold is derived from the raw topic
records (records -> Bronze -> Silver -> Gold), in the same plan or, for serving jobs, through a
stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.functions.coins import DEFAULT_WATCHLIST_ID, WORKER_THRESHOLD
from tickhouse.operators import alerts, arrivals, feed, ingest, metrics
from tickhouse.sources import snapshots as snapshot_source
from tickhouse.session import join_path, run_dir
from tickhouse.sources.tables import load_table, read_table


def tick_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic records."""
    return load_table(spark, data_dir, "tick_records")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver derived from the topic records."""
    return ingest.silver_from_records(tick_records(spark, data_dir))


def gold(spark: SparkSession, data_dir: str, duration: str = "1 minute") -> DataFrame:
    """Gold (window struct) derived from the topic records."""
    return metrics.window_metrics(silver(spark, data_dir), duration)


def gold_flat(spark: SparkSession, data_dir: str, duration: str = "1 minute") -> DataFrame:
    """Flat Gold: epoch-second bounds, min before max."""
    return metrics.flatten_windows(gold(spark, data_dir, duration))


def stored_gold(spark: SparkSession, data_dir: str, duration: str = "1 minute") -> DataFrame:
    """Gold written once to the shared folder, then read as a table.

    Jobs that serve requests, or read Gold in more than one branch of their plan, work from the table, with column
    pruning and pushed filters, and the topic is parsed once.
    """
    path = join_path(run_dir(spark, "gold"), "windows")
    gold(spark, data_dir, duration).write.parquet(path)
    return read_table(spark, path)


def stored_gold_flat(spark: SparkSession, data_dir: str, duration: str = "1 minute") -> DataFrame:
    """The stored Gold table with epoch-second bounds."""
    return metrics.flatten_windows(stored_gold(spark, data_dir, duration))


# Ingestion -------------------------------------------------------------------------------


def to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows of every topic message, stamped with this run's ingestion time."""
    return ingest.to_bronze(tick_records(spark, data_dir))


def parse_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's tick fields, identified by partition and offset."""
    return ingest.parse_ticks(tick_records(spark, data_dir), keep=("partition", "offset"))


def to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows, one per message."""
    return silver(spark, data_dir)


def dedupe_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver without repeated ticks: one row per (coin_id, api_timestamp)."""
    return ingest.dedupe_ticks(silver(spark, data_dir))


def split_valid_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message judged valid or rejected, with its raw text.

    Valid messages also become a new Silver table, and rejected ones a quarantine table.
    """
    return ingest.write_split_ticks(tick_records(spark, data_dir), run_dir(spark, "split_valid_ticks"))


def with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with UTC year, month, day and hour of each tick."""
    return ingest.with_calendar(silver(spark, data_dir))


def snapshot_to_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks of every successful landed response."""
    return snapshot_source.snapshot_to_ticks(load_table(spark, data_dir, "snapshots"))


def snapshot_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks with market cap and 24-hour price change as well."""
    return snapshot_source.snapshot_to_ticks(
        load_table(spark, data_dir, "snapshots"), extra_fields=True
    )


# Gold ------------------------------------------------------------------------------------


def window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold: one-minute average, maximum and minimum price per coin."""
    return gold(spark, data_dir)


def flatten_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold with epoch-second window bounds."""
    return gold_flat(spark, data_dir)


def with_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold with each window's rounded volatility."""
    return metrics.with_volatility(gold_flat(spark, data_dir))


def volatility_by_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold with volatility over the minimum price."""
    return metrics.with_volatility(gold_flat(spark, data_dir), base="min")


def with_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold with the change from each coin's previous window, and volatility."""
    return metrics.with_price_change(stored_gold_flat(spark, data_dir))


# Serving ---------------------------------------------------------------------------------


# Watchlists and coins --------------------------------------------------------------------


# Alerts ----------------------------------------------------------------------------------


def volatile_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows whose volatility is above 1 percent."""
    return alerts.volatile_only(metrics.with_volatility(gold_flat(spark, data_dir)))


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chat messages of every window above the worker's threshold."""
    vol = metrics.with_volatility(gold_flat(spark, data_dir))
    fired = alerts.volatile_only(vol.where(F.col("coin_id").isNotNull()), WORKER_THRESHOLD)
    return alerts.alert_messages(fired).select(
        "coin_id", "window_start", "volatility", "content", "payload"
    )


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every volatile window of a watched coin over all history, with its message."""
    return alerts.alert_backtest(gold_flat(spark, data_dir), load_table(spark, data_dir, "watchlists"))


def watchlist_alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every volatile window of every watchlist's coins over all history, with its message."""
    return alerts.watchlist_alert_backtest(
        gold_flat(spark, data_dir), load_table(spark, data_dir, "watchlists")
    )


def alert_poll_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alerts a worker polling every minute would have fired over stored Gold."""
    return alerts.alert_poll_history(
        stored_gold_flat(spark, data_dir), load_table(spark, data_dir, "watchlists")
    )


# Alert feed ------------------------------------------------------------------------------


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty newest logged alerts."""
    return feed.recent_alerts(load_table(spark, data_dir, "alert_log"))


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged alert as a feed row."""
    return feed.alert_feed(load_table(spark, data_dir, "alert_log"))


def alert_feed_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert panel: the twenty newest alerts as feed rows."""
    return feed.alert_feed_recent(load_table(spark, data_dir, "alert_log"))


# Arrivals --------------------------------------------------------------------------------


def late_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin and day: ticks that reached the broker after their window had closed."""
    return arrivals.late_tick_report(tick_records(spark, data_dir))


def ingest_lag_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin and hour: how long ticks took to reach the broker, to choose the watermark delay."""
    return arrivals.ingest_lag_metrics(tick_records(spark, data_dir))


def duplicate_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin and day: messages repeated by producer retries, and the gap between copies."""
    return arrivals.duplicate_message_report(tick_records(spark, data_dir))


def gold_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin and day: one-minute windows with data, their share of the day, longest gap."""
    return arrivals.gold_coverage(stored_gold_flat(spark, data_dir))


# Expected results in DuckDB SQL ----------------------------------------------------------
#
# Each constant states, over the same tables registered as views under their own names,
# what the job of the same name returns. They are written independently of the Spark
# plans (DuckDB's own JSON reader and printf rounding) and serve as tests of them.

_NUMBER = "('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')"


def _num(field: str) -> str:
    return (
        f"CASE WHEN json_type(j, '$.{field}') IN {_NUMBER} "
        f"THEN CAST(json_extract(j, '$.{field}') AS DOUBLE) END"
    )


def _round2(x: str) -> str:
    return (
        f"(CASE WHEN ({x}) IS NULL THEN NULL WHEN isnan({x}) OR isinf({x}) THEN ({x}) "
        f"ELSE CAST(printf('%.2f', {x}) AS DOUBLE) END)"
    )


def _volatility(avg: str = "avg_price", lo: str = "min_price", hi: str = "max_price") -> str:
    return f"(CASE WHEN {avg} = 0 THEN 0.0 ELSE {_round2(f'(({hi} - {lo}) / {avg}) * 100')} END)"


def _exact_mean() -> str:
    """The mean of the column ``exact``: whole-number division of the sum's digits, rounded once."""
    digits = "CAST(replace(CAST(sum(exact) AS VARCHAR), '.', '') AS HUGEINT)"
    scaled = lambda zeros: f"CAST(({digits} * 1{'0' * zeros}::HUGEINT) // count(exact) AS VARCHAR) || 'e-{18 + zeros}'"
    return f"CAST(CASE WHEN abs(sum(exact)) < 100 THEN {scaled(17)} ELSE {scaled(6)} END AS DOUBLE)"


def _fixed(x: str, places: int) -> str:
    return f"printf('%.{places}f', {x})"


def utc_timestamp_sql(us: str) -> str:
    return f"timezone('UTC', make_timestamp({us}))"


# Parsed messages: the four tick fields of each message, typed as the schema says.
PARSED_MESSAGES_CTE = f"""
parsed_messages AS (
  SELECT "partition", "offset", v,
    json_extract_string(j, '$.coin_id') AS coin_id,
    json_type(j, '$.coin_id') = 'VARCHAR' AS coin_is_text,
    {_num('price')} AS price,
    {_num('timestamp')} AS epoch_s,
    {_num('volume_24h')} AS volume_24h
  FROM (
    SELECT "partition", "offset", v,
      CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN CAST(v AS JSON) END END AS j
    FROM (SELECT "partition", "offset", decode(value) AS v FROM tick_records)
  )
)"""

# Silver fields with the event time in microseconds (truncated), null when not a time.
SILVER_FIELDS_CTE = f"""{PARSED_MESSAGES_CTE},
silver_fields AS (
  SELECT "partition", "offset", v, coin_id, coin_is_text, price, volume_24h, epoch_s,
    CASE WHEN epoch_s IS NULL OR isnan(epoch_s) OR isinf(epoch_s) OR abs(epoch_s) > 9.2e12 THEN NULL
         ELSE CAST(trunc(epoch_s * 1000000) AS BIGINT) END AS ts_us
  FROM parsed_messages
)"""



def windows_sql(ticks: str) -> str:
    """One-minute windows per coin over a relation with ``ts_us``, ``coin_id`` and ``price``."""
    return f"""
  SELECT ws_us, coin_id,
    CASE WHEN count(exact) = count(price) AND count(exact) > 0
         THEN {_exact_mean()}
         ELSE avg(price) END AS avg_price,
    min(price) AS min_price, max(price) AS max_price
  FROM (SELECT *, ts_us - (((ts_us % 60000000) + 60000000) % 60000000) AS ws_us,
               TRY_CAST(CAST(price AS VARCHAR) AS DECIMAL(38,18)) AS exact
        FROM {ticks} WHERE ts_us IS NOT NULL)
  GROUP BY ws_us, coin_id
"""


# Gold with epoch-second bounds: one-minute windows per coin.
GOLD_CTE = f"""{SILVER_FIELDS_CTE},
gold_us AS ({windows_sql("silver_fields")}),
gold_flat AS (
  SELECT ws_us / 1e6 AS window_start, (ws_us + 60000000) / 1e6 AS window_end,
         coin_id, avg_price, min_price, max_price
  FROM gold_us
),
gold_vol AS (
  SELECT *, {_volatility()} AS volatility FROM gold_flat
),
watched AS (
  SELECT * FROM gold_vol
  WHERE coin_id IN (SELECT coin_id FROM watchlists WHERE watchlist_id = 1)
),
latest AS (
  SELECT window_start, window_end, coin_id, avg_price, min_price, max_price FROM (
    SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY window_start DESC) AS rn
    FROM gold_flat WHERE coin_id IS NOT NULL) WHERE rn = 1
),
recent AS (
  SELECT coin_id, CAST(rn AS INTEGER) AS rank, window_start, window_end, avg_price, min_price, max_price
  FROM (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY window_start DESC) AS rn
        FROM gold_flat WHERE coin_id IS NOT NULL) WHERE rn <= 10
)"""


def _candles_sql(source: str) -> str:
    low_nan = "(isnan(min_price) OR isnan(open) OR isnan(avg_price))"
    return f"""
SELECT coin_id, CAST(floor(window_start) AS BIGINT) AS time, open,
  greatest(max_price, open, avg_price) AS high,
  CASE WHEN coalesce({low_nan}, false) THEN CAST('NaN' AS DOUBLE)
       ELSE least(min_price, open, avg_price) END AS low,
  avg_price AS close
FROM (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY coin_id ORDER BY window_start) = 1 THEN avg_price
                 ELSE lag(avg_price) OVER (PARTITION BY coin_id ORDER BY window_start) END AS open
  FROM {source}
)"""


PARSE_TICKS_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT "partition", "offset", coin_id, price, epoch_s, volume_24h FROM parsed_messages"""

WINDOW_METRICS_SQL = f"""WITH {GOLD_CTE}
SELECT struct_pack(start := {utc_timestamp_sql('ws_us')}, "end" := {utc_timestamp_sql('ws_us + 60000000')}) AS "window",
       coin_id, avg_price, max_price, min_price
FROM gold_us"""

FLATTEN_WINDOWS_SQL = f"""WITH {GOLD_CTE}
SELECT * FROM gold_flat"""

WITH_VOLATILITY_SQL = f"""WITH {GOLD_CTE}
SELECT * FROM gold_vol"""

VOLATILITY_BY_MIN_SQL = f"""WITH {GOLD_CTE}
SELECT *, CASE WHEN min_price = 0 THEN NULL
               ELSE {_round2('((max_price - min_price) / min_price) * 100')} END AS volatility
FROM gold_flat"""

WITH_PRICE_CHANGE_SQL = f"""WITH {GOLD_CTE}
SELECT window_start, window_end, coin_id, avg_price, min_price, max_price,
       avg_price - prev AS price_change,
       CASE WHEN prev = 0 THEN NULL ELSE ((avg_price - prev) / prev) * 100 END AS price_change_pct,
       volatility
FROM (SELECT *, lag(avg_price) OVER (PARTITION BY coin_id ORDER BY window_start) AS prev FROM gold_vol)"""

LATEST_METRICS_SQL = f"""WITH {GOLD_CTE}
SELECT * FROM latest"""

FRESH_ONLY_SQL = f"""WITH {GOLD_CTE}
SELECT * FROM latest WHERE (SELECT max(window_end) FROM gold_flat) - window_end <= 300"""

VOLATILE_ONLY_SQL = f"""WITH {GOLD_CTE}
SELECT * FROM gold_vol WHERE NOT isnan(volatility) AND abs(volatility) > 1.0"""


def message_sql(coin: str = "coin_id") -> str:
    small = (
        f"lower({coin}) IN ('dogecoin', 'cardano', 'ripple', 'tron', 'polkadot', "
        "'avalanche-2', 'chainlink')"
    )

    def price(c: str) -> str:
        return f"CASE WHEN {small} THEN {_fixed(c, 4)} ELSE {_fixed(c, 2)} END"

    name = f"upper(substr({coin}, 1, 1)) || lower(substr({coin}, 2))"
    marker = "CASE WHEN volatility > 0 THEN '📈' ELSE '📉' END"
    return (
        f"'🚨 **' || {name} || ' Volatility Alert!** ' || {marker} || chr(10) || "
        f"'**Average Price:** $' || {price('avg_price')} || chr(10) || "
        f"'**Min Price:** $' || {price('min_price')} || chr(10) || "
        f"'**Max Price:** $' || {price('max_price')} || chr(10) || "
        f"'**Change:** ' || {_fixed('volatility', 2)} || '% in the last minute!'"
    )


ALERT_MESSAGES_SQL = f"""WITH {GOLD_CTE}
SELECT coin_id, window_start, volatility, content, CAST(json_object('content', content) AS VARCHAR) AS payload
FROM (SELECT *, {message_sql()} AS content FROM gold_vol
      WHERE coin_id IS NOT NULL AND NOT isnan(volatility) AND abs(volatility) > 0.02)"""

ALERT_BACKTEST_SQL = f"""WITH {GOLD_CTE}
SELECT window_start, window_end, coin_id, avg_price, min_price, max_price, volatility,
       {message_sql()} AS content
FROM watched WHERE NOT isnan(volatility) AND abs(volatility) > 0.02"""

WATCHLIST_ALERT_BACKTEST_SQL = f"""WITH {GOLD_CTE}
SELECT watchlist_id, window_start, window_end, coin_id, avg_price, min_price, max_price, volatility,
       {message_sql()} AS content
FROM gold_vol JOIN (SELECT DISTINCT watchlist_id, coin_id FROM watchlists) USING (coin_id)
WHERE NOT isnan(volatility) AND abs(volatility) > 0.02"""

DAILY_CANDLES_SQL = f"""WITH {GOLD_CTE},
days AS (
  SELECT *, CAST(DATE '1970-01-01' + CAST(floor(window_start / 86400) AS INTEGER) AS DATE) AS day
  FROM gold_flat WHERE coin_id IS NOT NULL
)
SELECT coin_id, day,
       first(avg_price ORDER BY window_start) FILTER (WHERE avg_price IS NOT NULL) AS open,
       max(max_price) FILTER (WHERE avg_price IS NOT NULL) AS high,
       min(min_price) FILTER (WHERE avg_price IS NOT NULL) AS low,
       last(avg_price ORDER BY window_start) FILTER (WHERE avg_price IS NOT NULL) AS close
FROM days GROUP BY coin_id, day"""

# Brute force: every poll instant of the span, each coin's newest visible window found by an
# as-of join, then the freshness and threshold tests.
ALERT_POLL_HISTORY_SQL = f"""WITH {GOLD_CTE},
visible AS (SELECT *, window_end + 30 AS visible_at FROM watched),
instants AS (
  SELECT CAST(p AS DOUBLE) AS poll_at FROM (
    SELECT unnest(generate_series(CAST(ceil(min(visible_at) / 60) * 60 AS BIGINT),
                                  CAST(floor(max(window_end + 300) / 60) * 60 AS BIGINT), 60)) AS p
    FROM visible)
),
polls AS (
  SELECT c.coin_id, i.poll_at FROM instants i, (SELECT DISTINCT coin_id FROM visible) c
),
current AS (
  SELECT p.coin_id, p.poll_at, v.window_start, v.window_end, v.volatility
  FROM polls p ASOF JOIN visible v ON p.coin_id = v.coin_id AND p.poll_at >= v.visible_at
)
SELECT coin_id, poll_at, window_start, volatility FROM current
WHERE poll_at - window_end <= 300 AND NOT isnan(volatility) AND abs(volatility) > 0.02"""

WATCHLIST_STATUS_SQL = f"""WITH {GOLD_CTE},
pairs AS (SELECT DISTINCT watchlist_id, coin_id FROM watchlists
          WHERE watchlist_id IS NOT NULL AND coin_id IS NOT NULL),
judged AS (
  SELECT p.watchlist_id, p.coin_id, l.window_start, l.window_end,
         (SELECT max(window_end) FROM gold_flat) - l.window_end AS lag_s,
         {_volatility('l.avg_price', 'l.min_price', 'l.max_price')} AS volatility
  FROM pairs p LEFT JOIN latest l ON p.coin_id = l.coin_id
)
SELECT watchlist_id, coin_id,
  CASE WHEN window_start IS NULL THEN 'no_data'
       WHEN lag_s > 300 THEN 'stale'
       WHEN NOT isnan(volatility) AND abs(volatility) > 0.02 THEN 'alert'
       ELSE 'quiet' END AS status,
  window_end, lag_s, volatility
FROM judged"""

RECENT_METRICS_SQL = f"""WITH {GOLD_CTE}
SELECT * FROM recent"""

METRICS_ENDPOINT_SQL = f"""WITH {GOLD_CTE}
SELECT * FROM gold_flat WHERE coin_id = 'bitcoin' ORDER BY window_start DESC LIMIT 10"""

CANDLES_SQL = f"""WITH {GOLD_CTE}
{_candles_sql('recent')}"""

CANDLES_FULL_HISTORY_SQL = f"""WITH {GOLD_CTE}
{_candles_sql('(SELECT * FROM gold_flat WHERE coin_id IS NOT NULL)')}"""


def _usd_sql(x: str, places_expr: str, comma: bool) -> str:
    spec2 = "{:,.2f}" if comma else "{:.2f}"
    spec4 = "{:,.4f}" if comma else "{:.4f}"
    return (
        f"CASE WHEN {x} IS NULL THEN NULL "
        f"WHEN {places_expr} = 4 THEN (CASE WHEN {x} < 0 THEN '-$' ELSE '$' END) || format('{spec4}', abs({x})) "
        f"ELSE (CASE WHEN {x} < 0 THEN '-$' ELSE '$' END) || format('{spec2}', abs({x})) END"
    )


CANDLE_CHART_SERIES_SQL = f"""WITH {GOLD_CTE},
candle AS ({_candles_sql('recent')}),
placed AS (
  SELECT *, CASE WHEN coin_id IN ('dogecoin', 'cardano', 'ripple', 'tron', 'polkadot', 'avalanche-2',
                                  'chainlink') THEN 4 ELSE 2 END AS places
  FROM candle
)
SELECT coin_id, time, open, high, low, close,
  CAST(epoch(timezone('America/Sao_Paulo', to_timestamp(time))) AS BIGINT) AS time_local,
  CAST(CASE WHEN places = 4 THEN 0.0001 ELSE 0.01 END AS DOUBLE) AS tick_size,
  {_usd_sql('open', 'places', True)} AS open_label,
  {_usd_sql('high', 'places', True)} AS high_label,
  {_usd_sql('low', 'places', True)} AS low_label,
  {_usd_sql('close', 'places', True)} AS close_label
FROM placed"""

GOLD_REPORT_SQL = f"""WITH {GOLD_CTE}
SELECT {utc_timestamp_sql('ws_us')} AS window_start, {utc_timestamp_sql('ws_us + 60000000')} AS window_end,
       coin_id, avg_price, min_price, max_price
FROM gold_us ORDER BY ws_us ASC, coin_id ASC NULLS FIRST LIMIT 20"""

WITH_COIN_INFO_SQL = f"""WITH {GOLD_CTE}
SELECT l.*, c.name, c.symbol, c.icon,
  CASE WHEN l.coin_id IN ('dogecoin', 'cardano', 'ripple', 'tron', 'polkadot', 'avalanche-2',
                          'chainlink') THEN 4 ELSE 2 END AS decimals
FROM latest l LEFT JOIN coins c ON l.coin_id = c.coin_id"""

FILTER_COINS_SQL = f"""WITH {GOLD_CTE}
SELECT * FROM gold_flat WHERE coin_id IN (SELECT coin_id FROM watchlists WHERE watchlist_id = 1)"""

WATCHLIST_RECENT_METRICS_SQL = f"""WITH {GOLD_CTE},
pairs AS (SELECT DISTINCT watchlist_id, coin_id FROM watchlists
          WHERE watchlist_id IS NOT NULL AND coin_id IS NOT NULL)
SELECT p.watchlist_id, r.coin_id, r.rank, r.window_start, r.window_end, r.avg_price, r.min_price, r.max_price
FROM pairs p JOIN recent r ON p.coin_id = r.coin_id"""

WITH_CALENDAR_SQL = f"""WITH {SILVER_FIELDS_CTE},
silver AS (SELECT coin_id, price, volume_24h,
                  CASE WHEN ts_us IS NOT NULL THEN make_timestamp(ts_us) END AS t FROM silver_fields)
SELECT coin_id, price, volume_24h, timezone('UTC', t) AS api_timestamp,
       CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
       CAST(day(t) AS INTEGER) AS day, CAST(hour(t) AS INTEGER) AS hour
FROM silver"""

SPLIT_VALID_TICKS_SQL = f"""WITH {SILVER_FIELDS_CTE}
SELECT "partition", "offset", v AS value,
  coalesce(coin_is_text AND ts_us IS NOT NULL AND price IS NOT NULL AND NOT isnan(price), false) AS valid,
  coin_id, price, volume_24h,
  CASE WHEN ts_us IS NOT NULL THEN {utc_timestamp_sql('ts_us')} END AS api_timestamp
FROM silver_fields"""

# Ticks of successful responses: one copy of each response, one row per array element.
SNAPSHOT_TICKS_CTE = f"""
responses AS (
  SELECT snapshot_id, fetched_at, CAST(body AS JSON) AS b FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id) AS copy FROM snapshots
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body))
  WHERE copy = 1 AND json_type(CAST(body AS JSON)) = 'ARRAY'
),
elements AS (
  SELECT snapshot_id, fetched_at, unnest(CAST(json_extract(b, '$[*]') AS JSON[])) AS j FROM responses
),
snapshot_ticks AS (
  SELECT snapshot_id, fetched_at,
    CASE WHEN json_type(j, '$.id') = 'VARCHAR' THEN json_extract_string(j, '$.id') END AS coin_id,
    {_num('current_price')} AS price,
    {_num('total_volume')} AS volume_24h,
    epoch(fetched_at) AS timestamp,
    {_num('market_cap')} AS market_cap,
    {_num('price_change_percentage_24h')} AS price_change_percentage_24h
  FROM elements
)"""

SNAPSHOT_TO_TICKS_SQL = f"""WITH {SNAPSHOT_TICKS_CTE}
SELECT snapshot_id, fetched_at, coin_id, price, volume_24h, timestamp FROM snapshot_ticks"""

SNAPSHOT_EXTRA_FIELDS_SQL = f"""WITH {SNAPSHOT_TICKS_CTE}
SELECT * FROM snapshot_ticks"""

RECENT_ALERTS_SQL = """
SELECT _id, coin_id, avg_price, min_price, max_price, volatility, timestamp,
       CAST(row_number() OVER (ORDER BY timestamp DESC, _id ASC) AS INTEGER) AS position
FROM alert_log ORDER BY timestamp DESC, _id ASC LIMIT 20"""


def _feed_sql(source: str, extra: str = "") -> str:
    vol_text = (
        "CASE WHEN volatility = 0 THEN '0' "
        "ELSE regexp_replace(CAST(volatility AS VARCHAR), '\\.0$', '') END"
    )

    def price(c: str) -> str:
        return (
            f"CASE WHEN {c} IS NULL THEN NULL WHEN avg_price < 1 THEN '$' || {_fixed(c, 4)} "
            f"ELSE '$' || {_fixed(c, 2)} END"
        )

    return f"""
SELECT _id, {extra}
  upper(substr(coin_id, 1, 1)) || substr(coin_id, 2) AS coin_label,
  CASE WHEN volatility IS NULL THEN NULL ELSE {vol_text} || '% Vol' END AS vol_label,
  strftime(timezone('America/Sao_Paulo', timestamp), '%H:%M:%S') AS time_label,
  {price('avg_price')} AS avg_label,
  {price('max_price')} AS max_label
FROM {source}"""


ALERT_FEED_SQL = _feed_sql("alert_log")

ALERT_FEED_RECENT_SQL = _feed_sql(f"({RECENT_ALERTS_SQL})", "position,")


# Ticks with a usable coin and event time, with the broker time and the message's digest.
ARRIVALS_CTE = f"""{SILVER_FIELDS_CTE},
arrivals AS (
  SELECT s.coin_id, s.epoch_s, s.ts_us, epoch_us(m.timestamp) AS broker_us, sha256(m.value) AS digest,
         CAST(floor(s.ts_us / 86400000000) AS INTEGER) AS day_number
  FROM silver_fields s JOIN tick_records m ON s."partition" = m."partition" AND s."offset" = m."offset"
  WHERE s.coin_id IS NOT NULL AND s.ts_us IS NOT NULL
)"""

LATE_TICK_REPORT_SQL = f"""WITH {ARRIVALS_CTE}
SELECT coin_id, CAST(DATE '1970-01-01' + day_number AS DATE) AS day, count(*) AS ticks,
       count(*) FILTER (WHERE broker_us > (floor(ts_us / 60000000) + 1) * 60000000 + 30000000) AS late_ticks,
       (count(*) FILTER (WHERE broker_us > (floor(ts_us / 60000000) + 1) * 60000000 + 30000000)) / count(*)
         AS late_share,
       max(broker_us - ts_us) / 1e6 AS max_lag_s
FROM arrivals GROUP BY coin_id, day_number"""

INGEST_LAG_METRICS_SQL = f"""WITH {SILVER_FIELDS_CTE},
lags AS (
  SELECT s.coin_id, s.ts_us - (((s.ts_us % 3600000000) + 3600000000) % 3600000000) AS hour_us,
         epoch_us(m.timestamp) - s.ts_us AS lag_us
  FROM silver_fields s JOIN tick_records m ON s."partition" = m."partition" AND s."offset" = m."offset"
  WHERE s.ts_us IS NOT NULL
),
sorted AS (SELECT coin_id, hour_us, list_sort(list(lag_us)) AS l FROM lags GROUP BY coin_id, hour_us)
SELECT coin_id, {utc_timestamp_sql("hour_us")} AS hour, len(l) AS ticks, l[1] / 1e6 AS min_lag_s,
       l[(len(l) * 50 + 99) // 100] / 1e6 AS p50_lag_s, l[(len(l) * 95 + 99) // 100] / 1e6 AS p95_lag_s,
       l[(len(l) * 99 + 99) // 100] / 1e6 AS p99_lag_s, l[-1] / 1e6 AS max_lag_s
FROM sorted"""

DUPLICATE_MESSAGE_REPORT_SQL = f"""WITH {ARRIVALS_CTE},
copies AS (
  SELECT digest, coin_id, epoch_s, any_value(day_number) AS day_number, count(*) AS copies,
         (max(broker_us) - min(broker_us)) / 1e6 AS gap
  FROM arrivals GROUP BY digest, coin_id, epoch_s
)
SELECT coin_id, CAST(DATE '1970-01-01' + day_number AS DATE) AS day, count(*) AS messages,
       sum(copies - 1) AS extra_copies, max(CASE WHEN copies > 1 THEN gap END) AS max_copy_gap_s
FROM copies GROUP BY coin_id, day_number"""

GOLD_COVERAGE_SQL = f"""WITH {GOLD_CTE},
gaps AS (
  SELECT coin_id, window_start,
         window_start - lag(window_end) OVER (PARTITION BY coin_id ORDER BY window_start) AS gap
  FROM gold_flat WHERE coin_id IS NOT NULL
)
SELECT coin_id, CAST(DATE '1970-01-01' + CAST(floor(window_start / 86400) AS INTEGER) AS DATE) AS day,
       count(*) AS windows, count(*) / 1440 AS covered_share, max(gap) AS max_gap_s
FROM gaps GROUP BY coin_id, floor(window_start / 86400)"""
