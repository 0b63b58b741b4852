"""The training-data operators applied to whole tables of a folder.

Each function takes the session and a folder with one Parquet table per name (``documents``,
``pages``, ``embeddings``) and returns one row per document, page or query.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse.llm import classifier, html, merkle, mixing, neardup, ngrams, passages, pieces, quality, search, secrets, suffixes, topk
from tickhouse.session import run_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, broken rules and verdict."""
    report = quality.quality_report(_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return report.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"), F.col("failed").alias("rules"),
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts by pattern, a digest of the pattern spans, and all spans."""
    docs = _table(spark, data_dir, "documents")
    found = secrets.find_secrets(docs, secrets.train(secrets.labelled_samples(docs)))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long")
    return found.select(
        "row.doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(secrets.spans_text("base"), 256).alias("base_sha256"), secrets.spans_text("spans").alias("spans"),
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's share in the mix, in training order; documents not taken come first."""
    plan = mixing.plan_mix(_table(spark, data_dir, "documents"))
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "positions"
    ).orderBy(F.get("positions", 0), "doc_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every 20th vector with all others."""
    return topk.top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html.extract_text(_table(spark, data_dir, "pages"))


def read_model(path: str | None = None) -> bytes:
    """A piece model's file; by default the 32k byte-pair model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's piece ids, their number, and a digest of the text decoded from them."""
    model = read_model()
    decoded = pieces.decode(pieces.encode(_table(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", F.sha2("text", 256).alias("decoded_sha256"))


def without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size and digest after repeated passages of 35 words or more are removed."""
    cut = passages.remove_passages(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def without_earlier_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size and digest after strings of 100 bytes or more seen earlier are removed."""
    cut = suffixes.remove_earlier(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's trigram score against the counts of all documents."""
    return ngrams.score(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group on two-word shingles, and whether it stays."""
    groups = neardup.near_duplicates(_table(spark, data_dir, "documents"), size=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score from a classifier trained on the labels that aren't held out."""
    path = run_dir(spark, "statistics")
    classifier.measure_texts(_table(spark, data_dir, "documents")).write.parquet(path)
    measured = spark.read.parquet(path)
    labels = _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    scored = classifier.score_texts(measured, classifier.train(measured.join(labels, "doc_id"), "quality"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def verify_documents(docs: DataFrame, found: dict[str, str]) -> DataFrame:
    """Every document's place in a Merkle manifest, and whether a later copy of it still fits.

    ``docs`` holds the documents as the manifest covers them. ``found`` names, for fields that the copy may
    have changed, the column with the copy's value. Documents of one language form a tree.
    """
    leaf = lambda names: merkle.leaf_digest(*[F.col(c) for c in names])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(now)) for c, now in found.items()], F.lit(True))
    copy = F.when(~same, leaf([found.get(c, c) for c in DOCUMENT_FIELDS])).alias("copy")
    manifest = merkle.build_manifest(docs, leaf(DOCUMENT_FIELDS), F.col("lang"), F.col("doc_id"), [F.col("doc_id"), copy])
    folded = manifest.withColumn("folded_root", merkle.fold(F.coalesce("row.copy", "leaf"), F.col("steps")))
    return folded.select(
        "row.doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("steps")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    return search.rank(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
