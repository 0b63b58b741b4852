"""tickhouse: market price ticks refined into per-minute metrics, candles and alerts on Spark.

Raw JSON tick messages move through three append-only tables:

* Bronze: one row per topic message, key and value as text, stamped with the ingestion time.
* Silver: the typed tick (coin, price, 24-hour volume, event time), one row per Bronze row.
* Gold: average, maximum and minimum price per coin per one-minute event-time window.

Every step is a ``DataFrame -> DataFrame`` function that works on batch and streaming input
alike; the serving and alerting functions answer for every coin at once.
"""

__version__ = "0.1.0"
