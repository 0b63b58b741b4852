"""Secret scans: fixed patterns, plus Markov models that tell random strings from identifiers.

Two character-transition models, one of random strings and one of ordinary identifiers, are
fitted on labelled samples by a Spark aggregation. A long token is a secret when its
mean log-likelihood ratio under the two models exceeds a threshold. All of it is built-in Spark
expressions; the fitted model is a table of fixed size (alphabet squared).
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


class Pattern(NamedTuple):
    """``group`` of a match must have ``least`` characters or more."""

    kind: str
    regex: str
    group: int
    least: int


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Pattern("access", "AKIA[A-Z0-9]+", 0, 20),
    Pattern("hex", "(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
)
# Tokens long enough to judge; runs of digits alone are numbers, not secrets.
CANDIDATE = Pattern("random", r"(?<![A-Za-z0-9+/_=-])(?![0-9]+(?![A-Za-z0-9+/_=-]))[A-Za-z0-9+/_=-]{20,}", 0, 20)
SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def _spans(text: str, pattern: Pattern, order: int) -> Column:
    """Leftmost non-overlapping matches as code-point spans.

    Splitting at the pattern gives the text between matches, so a match starts after all pieces
    and matches before it. Texts without a match stop at the first test.
    """
    regex = F.lit(pattern.regex)
    gaps = F.transform(F.split(text, pattern.regex), F.char_length)
    found = F.arrays_zip(
        gaps.alias("gap"),
        F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, regex, F.lit(pattern.group)).alias("value"),
    )

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.char_length(x["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end"), x["value"].alias("value"))
        long_enough = F.char_length(x["value"]) >= pattern.least
        return F.struct(
            F.coalesce(end, start).alias("at"),
            F.when(long_enough, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    zero = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    walked = F.aggregate(found, zero, step)["spans"]
    return F.when(F.rlike(F.col(text), regex), walked).otherwise(F.array().cast(SPAN))


def labelled_samples(docs: DataFrame, size: int = 1000, text: str = "text") -> DataFrame:
    """Strings labelled random (true) or ordinary (false).

    Random samples are the digests of the numbers below ``size``, written in base 64 and in hexadecimal.
    Ordinary samples are the words of at most ``size`` documents in which no fixed pattern matches, alone and
    joined with the next word as identifiers are: in camel case, snake case and capitals in turn. The
    documents are those with the lowest hashes; only the hashes are compared, and the chosen texts stay
    spread over the tasks.
    """
    rows = docs.select(F.coalesce(F.col(text), F.lit("")).alias("t"), F.xxhash64("doc_id", text).alias("h"))
    lowest = rows.select("h").distinct().orderBy("h").limit(size)
    chosen = rows.join(lowest, "h").dropDuplicates(["h"])
    digest = lambda salt: F.sha2(F.concat(F.col("id").cast("string"), F.lit(salt)), 256)
    random = F.array(F.base64(F.unhex(digest("a"))), F.base64(F.unhex(digest("b"))), F.substring(digest("c"), 1, 40))
    clean = ~reduce(lambda a, b: a | b, [F.rlike(F.col("t"), F.lit(p.regex)) for p in PATTERNS])
    words = F.when(clean, F.regexp_extract_all("t", F.lit("[A-Za-z0-9+/_=-]{3,}"), F.lit(0))).otherwise(F.array())

    def joined(word: Column, i: Column) -> Column:
        following = F.coalesce(F.get("words", i + 1), F.lit(""))
        snake = F.concat(word, F.lit("_"), following)
        return F.when(i % 3 == 0, F.concat(F.initcap(word), F.initcap(following))).when(i % 3 == 1, snake).otherwise(F.upper(snake))

    found = chosen.select(words.alias("words"))
    ordinary = found.select(F.explode(F.concat("words", F.transform("words", joined))).alias("sample"), F.lit(False).alias("random"))
    return ordinary.union(docs.sparkSession.range(size).select(F.explode(random), F.lit(True)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios (random over ordinary) of each character given the one before it.

    Transitions are counted by Spark. To each character's counts, ``len(ALPHABET)`` more are added in
    proportion to how often every character follows any other, so that those after a character never seen
    are judged by themselves. The result has ``len(ALPHABET)`` squared entries whatever the number of
    samples; without samples all are 0.
    """
    n = len(ALPHABET)
    pairs = samples.select("random", F.explode(F.transform(F.sequence(F.lit(1), F.greatest(F.char_length("sample") - 1, F.lit(1))), lambda i: F.substring("sample", i, F.lit(2)))).alias("pair"))
    counts = {label: [[0] * n for _ in range(n)] for label in (True, False)}
    for label, pair, count in pairs.where("length(pair) = 2").groupBy("random", "pair").count().collect():
        if pair[0] in ALPHABET and pair[1] in ALPHABET:
            counts[label][ALPHABET.index(pair[0])][ALPHABET.index(pair[1])] += count

    def logs(table: list[list[int]]) -> list[float]:
        total = sum(map(sum, table)) + n
        usual = [n * (sum(column) + 1) / total for column in zip(*table)]
        return [math.log((count + more) / (sum(row) + n)) for row in table for count, more in zip(row, usual)]

    return [a - b for a, b in zip(logs(counts[True]), logs(counts[False]))]


def likelihood_ratio(token: Column, model: list[float]) -> Column:
    """How much likelier the token is as a random string: the mean log ratio of its characters.

    A sum would grow with the token, so that long names would pass any threshold.
    """
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    place = lambda c: F.locate(c, F.lit(ALPHABET)) if isinstance(c, str) else F.instr(F.lit(ALPHABET), c)
    codes = F.transform(F.split(token, ""), lambda c: place(c) - 1)
    steps = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)), lambda a, b: F.get(table, a * len(ALPHABET) + b))
    return F.try_divide(F.aggregate(steps, F.lit(0.0), lambda a, x: a + F.coalesce(x, F.lit(0.0))), F.size(steps))


def find_secrets(docs: DataFrame, model: list[float], threshold: float = 2.0, text: str = "text") -> DataFrame:
    """Each input row as ``row`` with ``spans``: start, kind (place in ``KINDS``), end, value.

    Spans count code points, end exclusive, and are sorted by start, then kind. A token judged
    random is added when no pattern's span touches it. A null text has no spans.
    """
    packed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    base = packed.withColumn("base", F.array_sort(F.concat(*[_spans("t", p, i) for i, p in enumerate(PATTERNS)])))
    tokens = base.withColumn("tokens", _spans("t", CANDIDATE, len(PATTERNS)))
    free = lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    random = F.filter("tokens", lambda x: free(x) & (likelihood_ratio(x["value"], model) > threshold))
    return tokens.select("row", "t", "base", F.array_sort(F.concat("base", random)).alias("spans"))


KINDS = tuple(p.kind for p in (*PATTERNS, CANDIDATE))


def spans_text(spans: str) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, model: list[float], mask: str = "[secret]", text: str = "text") -> DataFrame:
    """The documents with every secret replaced by ``mask``; other texts and columns are unchanged.

    Overlapping spans become one mask. Null texts stay null.
    """
    found = find_secrets(docs, model, text=text)

    def cut(state: Column, s: Column) -> Column:
        piece = F.concat(F.substring("t", state["at"] + 1, s["start"] - state["at"]), F.lit(mask))
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(s["start"] >= state["at"], F.concat(state["pieces"], F.array(piece))).otherwise(state["pieces"]).alias("pieces"),
        )

    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("pieces"))
    done = F.aggregate("spans", zero, cut)
    clean = F.concat(F.array_join(done["pieces"], ""), F.substring("t", done["at"] + 1, F.char_length("t")))
    masked = F.when(F.size("spans") > 0, clean).otherwise(F.col(f"row.{text}"))
    return found.select(F.col("row").withField(text, masked).alias("row")).select("row.*")
