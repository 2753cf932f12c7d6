"""Predefined queries that run each operator on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.llm import (
    language,
    search,
    secret_scan,
    sentence_pieces,
    token_files,
    toxicity,
    warc,
)
from wardledger.llm.chunk_table import resolve_tokenizer_path
from wardledger.llm.decontamination import flag_contaminated
from wardledger.llm.near_duplicates import group_near_duplicates
from wardledger.llm.tables import read_corpus
from wardledger.sources.scratch import new_folder

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_BPE_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.7


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of rule matches.

    Rule-based spans cover the full match, so an assignment's span starts at the variable name.
    """
    documents = read_corpus(spark, data_dir)
    findings = secret_scan.find_secrets(
        documents, secret_scan.fit_secret_model(documents)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def to_full_match(span: Column) -> Column:
        start = F.coalesce(span["match_start"], span["start"]).alias("start")
        rank = F.array_position(
            F.lit([*secret_scan.RULES, secret_scan.INFERRED]), span["kind"]
        )
        return F.struct(
            start, rank, span["kind"].alias("kind"), span["end"].alias("end")
        )

    def format_spans(spans: Column) -> Column:
        matches = F.sort_array(F.transform(spans, to_full_match))
        entries = F.transform(
            matches, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(entries, ",")

    return findings.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.RULES
        ),
        F.sha2(format_spans(filter_spans(*secret_scan.RULES)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(secret_scan.INFERRED)).cast("long").alias("n_inferred"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by at least 80% Jaccard similarity of their 4-word shingles."""
    return group_near_duplicates(
        read_corpus(spark, data_dir), shingle_words=4, percent=80
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    return sentence_pieces.encode_pieces(
        read_corpus(spark, data_dir), model, decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 hits for the text of each document whose id is a multiple of 50."""
    documents = read_corpus(spark, data_dir)
    query_documents = documents.where(F.col("doc_id") % 50 == 0)
    queries = query_documents.select(F.col("doc_id").alias("query_id"), "text")
    return search.search(search.build_index(documents), queries, k=10)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and report the best-matching item."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus(spark, data_dir), benchmark)


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC, with duplicate payloads as revisits, and read back record metadata."""
    warc_dir = output_dir or new_folder(spark, "archives")
    warc.write_warc(read_corpus(spark, data_dir, "pages"), warc_dir)
    return warc.read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as packed token ids and read back their offsets and checksums."""
    token_dir = output_dir or new_folder(spark, "tokens")
    tokenizer = resolve_tokenizer_path(BYTE_BPE_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(
        read_corpus(spark, data_dir), token_dir, tokenizer, EOS_TOKEN_ID
    )
    return token_files.read_token_files(spark, token_dir, as_bytes=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a third of the labels."""
    documents = read_corpus(spark, data_dir)
    held_out = _in_fold(1, of=3)
    labels = read_corpus(spark, data_dir, "labels").where(~held_out)
    model = toxicity.fit_toxicity_model(documents, labels)
    offsets = F.transform(
        "spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.array_join(offsets, ",").alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of them when fitting dictionaries."""
    documents = read_corpus(spark, data_dir)
    held_out = _in_fold(0, of=5)
    dictionaries = language.fit_dictionaries(documents.where(~held_out))
    return language.identify_languages(documents, dictionaries).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, given `of` folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
