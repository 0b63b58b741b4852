"""Column expressions for rounding, number text, capitalisation and clocks.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation. None of it depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Reader options that keep to the JSON standard's double quotes.
STRICT_JSON = {"allowSingleQuotes": "false"}


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_infinite(c: Column) -> Column:
    return (c == F.lit(float("inf"))) | (c == F.lit(float("-inf")))


def _first_tie(places: int) -> float | None:
    """``5e-(places + 1)`` when its stored double lies above the tie, else None.

    When every kept digit is zero (0.0005 at 3 places, 0.00005 at 4), ``format_number``
    rounds this tie to even (zero) although the double lies above it, as Python's rounding
    shows; Python's own text for the value and its negative is used instead. Where the
    double lies below the tie both give zero and no special case is needed. All other ties
    and values tested at 2 and 4 places format as Python does.
    """
    tie = float(f"5e-{places + 1}")
    return tie if round(tie, places) != 0 else None


def fixed_text(c: ColumnLike, places: int, thousands: bool = False) -> Column:
    """The number with exactly ``places`` decimals, as Python's ``f"{x:.{places}f}"`` writes it.

    Rounding starts from the double's exact binary value, and exact ties go to even
    (``format_number`` formats through ``BigDecimal`` with half-even rounding).
    ``thousands`` keeps the comma separators. NaN and infinities use Python's spelling.
    """
    c = _col(c)
    text = F.format_number(c, places)
    if not thousands:
        text = F.regexp_replace(text, ",", "")
    out = (
        F.when(F.isnan(c), F.lit("nan"))
        .when(c == F.lit(float("inf")), F.lit("inf"))
        .when(c == F.lit(float("-inf")), F.lit("-inf"))
    )
    tie = _first_tie(places)
    if tie is not None:
        out = out.when(c == F.lit(tie), F.lit(f"{tie:.{places}f}")).when(
            c == F.lit(-tie), F.lit(f"{-tie:.{places}f}")
        )
    return out.otherwise(text)


def round_exact(c: ColumnLike, places: int) -> Column:
    """Python's ``round(x, places)``: the exact binary value rounded half-even, as a double."""
    c = _col(c)
    rounded = F.regexp_replace(F.format_number(c, places), ",", "").try_cast("double")
    out = F.when(F.isnan(c) | _is_infinite(c), c)
    tie = _first_tie(places)
    if tie is not None:
        out = out.when(c == F.lit(tie), F.lit(round(tie, places))).when(
            c == F.lit(-tie), F.lit(round(-tie, places))
        )
    return out.otherwise(rounded)


def usd_text(c: ColumnLike, places: int, thousands: bool = False) -> Column:
    """``$`` and the price with ``places`` decimals; negative amounts read ``-$5.00``."""
    c = _col(c)
    body = fixed_text(F.abs(c), places, thousands)
    return F.when(c < 0, F.concat(F.lit("-$"), body)).otherwise(F.concat(F.lit("$"), body))


def usd_text_by_places(c: ColumnLike, places: ColumnLike, thousands: bool = False) -> Column:
    """As :func:`usd_text`, with the decimals (2 or 4) taken per row from ``places``."""
    places = _col(places)
    return F.when(places == 4, usd_text(c, 4, thousands)).otherwise(usd_text(c, 2, thousands))


def shortest_text(c: ColumnLike) -> Column:
    """The shortest decimal text of a double without exponent or trailing ``.0``: ``2``, ``0.5``, ``1.98``.

    This is how a browser prints a number. Values Spark would print with an exponent are
    re-spelled from the decimal expansion of the same shortest digits.
    """
    c = _col(c)
    text = c.cast("string")
    plain = F.regexp_replace(text, r"\.0$", "")
    expanded = F.regexp_replace(
        F.regexp_replace(c.try_cast("decimal(38,12)").cast("string"), r"0+$", ""), r"\.$", ""
    )
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c == 0, F.lit("0"))
        .when(F.isnan(c) | _is_infinite(c), text)
        .when(F.instr(text, "E") > 0, F.coalesce(expanded, text))
        .otherwise(plain)
    )


def json_text(v: ColumnLike) -> Column:
    """A parsed JSON value (variant) as text when it is a JSON string; null for any other type."""
    v = _col(v)
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def json_number(v: ColumnLike) -> Column:
    """A parsed JSON value (variant) as a double when it is a JSON number; null for any other type."""
    v = _col(v)
    return F.when(~F.schema_of_variant(v).isin("STRING", "BOOLEAN"), F.try_variant_get(v, "$", "double"))


def is_json_string(text: ColumnLike, field: str) -> Column:
    """Whether ``field`` of a JSON object's text is a string. Parses the text: use it behind a rarer condition."""
    value = F.from_json(_col(text), f"`{field}` variant")[field]
    return F.coalesce(F.schema_of_variant(value) == F.lit("STRING"), F.lit(False))


def capitalize(c: ColumnLike) -> Column:
    """Python's ``str.capitalize``: first character upper-cased, the rest lower-cased."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def upper_first(c: ColumnLike) -> Column:
    """First character upper-cased, the rest unchanged (``avalanche-2`` gives ``Avalanche-2``)."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 1 << 30))


def epoch_seconds(ts: ColumnLike) -> Column:
    """A timestamp as epoch seconds (double)."""
    return _col(ts).cast("double")


def event_time(epoch_s: ColumnLike) -> Column:
    """Epoch seconds as a timestamp, truncated to microseconds; null for NaN or out of range."""
    return _col(epoch_s).try_cast("timestamp")


def local_epoch_seconds(ts: ColumnLike, tz: str) -> Column:
    """Epoch seconds shifted by the UTC offset of ``tz`` at that instant (whole seconds)."""
    return F.unix_seconds(F.from_utc_timestamp(_col(ts), tz))


def clock_text(ts: ColumnLike, tz: str) -> Column:
    """The wall-clock time of ``ts`` in ``tz`` on a 24-hour clock, ``HH:mm:ss``."""
    secs = local_epoch_seconds(ts, tz)
    return F.format_string(
        "%02d:%02d:%02d",
        F.pmod(F.floor(secs / 3600), F.lit(24)),
        F.pmod(F.floor(secs / 60), F.lit(60)),
        F.pmod(secs, F.lit(60)),
    )


def utc_day_number(ts: ColumnLike) -> Column:
    """Days since 1970-01-01 of the UTC date of ``ts``."""
    return F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int")


def utc_hour(ts: ColumnLike) -> Column:
    """Hour of the day of ``ts`` in UTC."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / 3600), F.lit(24)).cast("int")


def decimals_for(coin_id: ColumnLike, four_decimal_coins: tuple[str, ...]) -> Column:
    """4 for the listed coins, 2 for every other coin (exact match)."""
    return F.when(_col(coin_id).isin(*four_decimal_coins), F.lit(4)).otherwise(F.lit(2))
