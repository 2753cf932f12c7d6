"""Convert a table of raw documents into token IDs for language model training.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA_DIR OUTPUT_DIR

The data directory must contain `documents.parquet` and `benchmark.parquet`. Every stage except
the last preserves its input columns, and all stages accept an empty table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.llm.chunk_table import resolve_tokenizer_path
from wardledger.llm.decontamination import drop_contaminated
from wardledger.llm.language import drop_unidentified, fit_dictionaries
from wardledger.llm.near_duplicates import drop_near_duplicates
from wardledger.llm.queries import SENTENCEPIECE_MODEL
from wardledger.llm.secret_scan import fit_secret_model, redact_secrets
from wardledger.llm.sentence_pieces import encode_pieces
from wardledger.llm.tables import read_corpus
from wardledger.session import build_session
from wardledger.sources.scratch import IterationCheckpoint
from wardledger.sources.shipping import ship_library


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language in `lang` confidently."""
    ship_library(spark)
    return drop_unidentified(docs, fit_dictionaries(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ID per near-duplicate group."""
    ship_library(spark)
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` if present. All rows and nulls are preserved."""
    ship_library(spark)
    redacted_df = redact_secrets(docs, fit_secret_model(docs))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, token `ids`, their decoded `text` and `n_tokens`. Null text has no IDs."""
    ship_library(spark)
    encoded_df = encode_pieces(
        docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL), decoded=True
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact),
    ("sentence_pieces", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, checkpointing intermediate results to the shared directory."""
    docs = read_corpus(spark, sf_dir)
    checkpoint = IterationCheckpoint()
    *cleaning_stages, (_, last_stage) = PIPELINE_STAGES
    for _, stage in cleaning_stages:
        docs = checkpoint.save(stage(spark, docs, sf_dir))
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description="Prepare a corpus for training.")
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
