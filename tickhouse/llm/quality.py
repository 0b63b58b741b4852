"""Quality rules: a table of thresholds compiled into one projection of text ratios.

Every measure and every rule is a built-in Spark expression, so a scan, its measures and the
verdict run in one stage without a shuffle or Python.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"

# Frequent function words by language code.
STOP_WORDS = {
    lang: words.split()
    for lang, words in {
        "en": "the of and to in a is that for it with be are was on as this by from at or an not have i you he they we his her but",
        "de": "der die das und ist von den mit zu ein eine nicht auf für im dem des sich in es er sie ich als auch an war so wie",
        "fr": "le la les de et un une en que qui est pour dans du pas au sur par des il elle je ne se ce plus avec à on",
        "es": "el la los las de y en que un una por con se del no su al lo como más para es a o le fue pero",
        "it": "il la lo le gli i di e che un una in per con non si del della da al è a ma come più sono ha nel",
        "pt": "o a os as de e que um uma em para com não se do da dos das no na por é mais como mas ao foi ele",
        "nl": "de het een en van in is dat op te met voor niet aan zijn er die ook als bij om maar was hij ik ze",
        "sv": "och i att det som en på är av för med den till inte har de ett om var jag han men vi så från hon",
        "da": "og i at det som en på er af for med den til ikke har de et om var jeg han men vi så fra hun",
        "no": "og i at det som en på er av for med den til ikke har de et om var jeg han men vi så fra hun",
        "fi": "ja on ei se että hän oli mutta kun niin kuin myös joka ovat tai jos nyt mitä sen hänen ne ole olla sekä vain jo kanssa",
        "pl": "i w na z do nie się że to jest o jak za po od a ale dla przez co tak był są jego przy czy",
        "ru": "и в не на что с он а как это по но к из у за от так же для о был его она они я мы все",
        "el": "και το να του η της με που την από για τα είναι των σε ο οι στο θα τη στην τον δεν τους ένα μια",
    }.items()
}


class Rule(NamedTuple):
    """A text fails when ``measure op limit`` holds; ``measure`` is a SQL expression."""

    name: str
    measure: str
    op: str
    limit: float


RULES = (
    Rule("few_words", "n_words", "<", 50),
    Rule("repeated_words", "n_repeat_words / n_words", ">", 0.5),
    Rule("short_words", "word_chars / n_words", "<", 2.5),
    Rule("long_words", "word_chars / n_words", ">", 12),
    Rule("symbols", "n_symbols / n_words", ">", 0.1),
    Rule("repeated_lines", "n_dup_lines / n_lines", ">", 0.34),
    Rule("no_stop_words", "n_stop_words / n_words", "<", 0.06),
)


def words_of(text: Column) -> Column:
    """The words of a text: its longest runs without a space or control white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _repeated_words(words: str, windows: str) -> Column:
    """Words in three-word windows that occur at least twice in the text.

    ``windows`` holds (hash, place) pairs in order, so that equal windows are neighbours.
    """
    size = F.size(windows)
    at = lambda i: F.get(F.col(windows), i)["h"]
    twice = F.filter(windows, lambda x, i: at(i - 1).eqNullSafe(x["h"]) | at(i + 1).eqNullSafe(x["h"]))
    return F.when(size > 1, F.array_sort(F.transform(twice, lambda x: x["p"])))


def _stop_words(words: str, lang: Column) -> Column:
    """How many words are stop words of any list; null where the text's language has none."""
    code = F.lower(F.regexp_extract(lang, "^[A-Za-z]+", 0))
    known = sorted({w for words in STOP_WORDS.values() for w in words})
    return F.when(code.isin(list(STOP_WORDS)), F.size(F.filter(words, lambda w: F.lower(w).isin(known))).cast("long"))


def measure_texts(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Each input row as the struct ``row``, with the counts that the rules use.

    A null text counts as empty. The column ``lang`` holds language codes such as ``en`` or ``pt-BR``;
    stop words are only counted for languages with a list, so not without the column. Columns of the input never clash with the counts, since they
    stay inside ``row``.
    """
    code = F.col(lang) if lang in docs.columns else F.lit(None).cast("string")
    packed = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("t"), code.alias("code"))
    n = F.size("words")
    window = lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
    placed = F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("p")))
    return (
        packed.withColumn("words", words_of(F.col("t")))
        .withColumn("lines", F.filter(F.split("t", "\n"), lambda x: x.rlike(WORD)))
        .withColumn("hashes", F.when(n > 3, F.slice(F.transform("words", window), 1, n - 2)))
        .withColumn("windows", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), F.sort_array(placed)))
        .withColumn("places", _repeated_words("words", "windows"))
        .select(
            "row",
            n.cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace("t", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(
                F.aggregate(
                    F.transform("places", lambda p, i: F.coalesce(F.least(F.get("places", i + 1) - p, F.lit(3)), F.lit(3))),
                    F.lit(0).cast("long"),
                    lambda a, x: a + x,
                ),
                F.lit(0).cast("long"),
            ).alias("n_repeat_words"),
            _stop_words("words", F.col("code")).alias("n_stop_words"),
        )
    )


def apply_rules(measured: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``failed``, the names of the rules a text breaks, and ``kept``, true when there are none.

    A ratio without a denominator (a text without words or lines) breaks no rule by itself, nor does
    a null measure (stop words of a language without a list).
    """
    broken = [F.when(F.expr(f"try_divide({r.measure.replace(' / ', ', ')}) {r.op} {r.limit}" if " / " in r.measure else f"{r.measure} {r.op} {r.limit}"), F.lit(r.name)) for r in rules]
    return measured.withColumn("failed", F.array_compact(F.array(*broken))).withColumn("kept", F.size("failed") == 0)


def quality_report(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every input row (as ``row``) with its counts, broken rules and verdict."""
    return apply_rules(measure_texts(docs, text))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that break no rule, with their columns unchanged.

    The verdict passes through ``inline``, which a filter is not pushed below. Otherwise Spark would
    write out the measures anew in the filter for each of their uses.
    """
    judged = quality_report(docs, text).select(F.inline(F.array(F.struct("row", "kept"))))
    return judged.where("kept").select("row.*")
