"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes the
full output of the previous stage. All stages except the last preserve their input columns, including extra ones.
Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from martsmith.llm import mixing, pii, quality, queries, simhash, tokenization
from martsmith.llm.runtime import CheckpointWorkspace
from martsmith.session import create_session
from martsmith.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including those with null or empty text."""
    model = quality.fit_quality_model(docs, queries.training_labels(spark, sf_dir))
    return quality.filter_by_quality(docs, model, queries.MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping one row with the smallest id per cluster. Rows with a null id are dropped."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return pii.redact_pii(docs, pii.fit_pii_model(docs)).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, towards its weight. Copies of a document share its id."""
    rates = mixing.compute_sampling_rates(
        docs,
        mixing.round_robin_weights(queries.SOURCE_WEIGHTS),
        max_repeats=queries.MAX_REPEATS,
    )
    return mixing.mix(docs, rates)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether its ids decode back to the original text. Null text yields null ids."""
    encoded_df = tokenization.encode(docs, tokenization.load_model())
    return encoded_df.select(
        "doc_id", "lang", "source", "ids", "n_tokens", "round_trip"
    )


STAGES = [
    ("quality_filter", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate results as Parquet to the shared checkpoint directory."""
    *early_stages, penultimate_stage, final_stage = (stage for _, stage in STAGES)
    docs = queries.read_table(spark, sf_dir, "documents")
    with CheckpointWorkspace() as workspace:
        for stage in early_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        # The result reads this table lazily, so it must outlive the workspace's checkpoints.
        docs = materialize(penultimate_stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a folder of corpus tables into token ids."
    )
    parser.add_argument("corpus_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument(
        "output_dir", help="a new folder for the Parquet files of token ids"
    )
    args = parser.parse_args()
    run(create_session("corpus pipeline"), args.corpus_dir).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
