"""Predefined reports that run each operator with its production settings on a directory of corpus tables.

The directory contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_set,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from martsmith.llm import (
    licenses,
    mixing,
    multi_index,
    pii,
    quality,
    secret_scan,
    simhash,
    tokenization,
)
from martsmith.llm.neighbour_descent import DescentConfig, find_near_duplicate_vectors
from martsmith.llm.pii_labelers import PII_DETECTORS
from martsmith.llm.runtime import make_arrow_udf
from martsmith.llm.spans import format_spans
from martsmith.llm.substring_dedup import remove_duplicate_spans
from martsmith.operators.frames import alias_columns
from martsmith.sources.scratch import materialize

MIN_REPEAT_WORDS = 20
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
MIN_COSINE = 0.93
SOURCE_WEIGHTS, MAX_REPEATS = (5, 2, 1), 3
MIN_QUALITY = 0.5
QUERY_EVERY, NEIGHBOURS = 20, 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the holdout set: the third of the documents excluded from training and used to measure accuracy."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, number of words removed as duplicates, and a digest of the remaining text."""
    deduplicated = remove_duplicate_spans(
        read_table(spark, data_dir, "documents"), MIN_REPEAT_WORDS
    )
    digest_udf = make_arrow_udf(
        spark, _word_digests, "struct<words: bigint, sha256: string>"
    )
    with_digest = deduplicated.withColumn("kept", digest_udf("text"))
    n_words = (col("kept.words") + col("n_removed")).alias("n_words")
    return with_digest.select(
        "doc_id", n_words, "n_removed", *alias_columns(kept_sha256="kept.sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's conclusive PII matches, plus all detected spans."""
    docs = read_table(spark, data_dir, "documents")
    doc_spans = pii.with_pii_spans(docs, pii.fit_pii_model(docs))
    doc_spans = doc_spans.select(
        "doc_id",
        *alias_columns(
            spans="pii_spans", base=F.filter("pii_spans", lambda span: span["certain"])
        ),
    )
    return _build_span_report(
        doc_spans, [detector.kind for detector in PII_DETECTORS if detector.conclusive]
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's near-duplicate links and group within its label, plus the audited recall."""
    result = find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"),
        "label",
        DescentConfig(threshold=MIN_COSINE),
    )
    return result.groups.withColumn("audited_recall", lit(result.recall))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of tracked license names, all license labels, and a confidence score per document."""
    scans = licenses.with_licenses(read_table(spark, data_dir, "documents"))
    scan = col("licenses")
    mentions = col("licenses.mentions")
    return scans.select(
        "doc_id",
        *alias_columns(
            n_words=scan["n_words"],
            n_base=size(mentions).cast("bigint"),
            first_word=array_min(mentions["start"]).cast("bigint"),
            last_word=array_max(mentions["start"]).cast("bigint"),
            base_labels=array_join(array_sort(array_distinct(mentions["label"])), ","),
            labels=array_join(scan["labels"], ","),
            score=scan["score"],
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, its source's size and target, and the words it contributes to the mix."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    rates = mixing.compute_sampling_rates(
        doc_sizes,
        mixing.round_robin_weights(SOURCE_WEIGHTS),
        col("size"),
        max_repeats=MAX_REPEATS,
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mixing.with_copy_counts(doc_sizes, rates).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's generic secret candidates, all spans, and likely live spans.

    ``spans`` lists every finding regardless of verdict. ``live_spans`` and ``example_spans`` are subsets of it.
    """
    docs = read_table(spark, data_dir, "documents")
    kinds = [detector.kind for detector in secret_scan.DETECTORS]
    generic_kinds = [detector.kind for detector in secret_scan.GENERIC_DETECTORS]
    findings = secret_scan.find_secrets(docs)
    span_struct = struct(
        "start", array_position(lit(kinds), col("kind")), "kind", "end", "verdict"
    )
    per_document = findings.groupBy("doc_id").agg(
        sort_array(collect_set(span_struct)).alias("spans")
    )
    doc_spans = docs.select("doc_id").join(per_document, "doc_id", "left")
    doc_spans = doc_spans.withColumn("spans", coalesce("spans", array()))
    doc_spans = doc_spans.withColumn(
        "base", F.filter("spans", lambda span: span["kind"].isin(generic_kinds))
    )

    def format_by_verdict(verdict: str) -> Column:
        return format_spans(F.filter("spans", lambda span: span["verdict"] == verdict))

    return _build_span_report(
        doc_spans,
        generic_kinds,
        live_spans=format_by_verdict(secret_scan.LIVE),
        example_spans=format_by_verdict(secret_scan.EXAMPLE),
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded = tokenization.encode(
        read_table(spark, data_dir, "documents"), tokenization.load_model()
    )
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's probability of being good and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.with_quality_score(
        docs, quality.fit_quality_model(docs, training_labels(spark, data_dir))
    )
    predicted = (col("quality_score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        *alias_columns(
            held_out=is_held_out(), score="quality_score", predicted=predicted
        ),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 20 neighbours by inner product for every 20th vector, plus the measured recall."""
    vectors = read_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    result = multi_index.find_nearest_neighbours(
        multi_index.build_index(vectors), query_vectors, NEIGHBOURS
    )
    return result.rows.withColumn("measured_recall", lit(result.recall))


def _word_digests(texts: pa.Array) -> pa.Array:
    """Return each text's word count and the SHA-256 of its words joined by single spaces."""
    word_lists = ((text.as_py() or b"").split() for text in texts.cast(pa.binary()))
    digests = [
        (len(words), hashlib.sha256(b" ".join(words)).hexdigest())
        for words in word_lists
    ]
    return pa.array(digests, pa.struct({"words": pa.int64(), "sha256": pa.string()}))


def _build_span_report(
    doc_spans: DataFrame, kinds: Sequence[str], **extra_columns: Column
) -> DataFrame:
    """Return per-kind counts and a digest of the ``base`` spans, plus a formatted list of all ``spans``."""

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("base", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    summary_columns = alias_columns(
        base_sha256=sha2(format_spans(col("base")), 256),
        spans=format_spans(col("spans")),
        **extra_columns,
    )
    return doc_spans.select("doc_id", *map(count_spans, kinds), *summary_columns)
