"""Predefined plans over a corpus directory, each a function of `(spark, data_dir)`.

The directory contains these Parquet tables, each as `<name>.parquet`: `documents` (doc_id, text, lang, source,
n_chars), `labels` (doc_id, quality, toxic), `pages` (page_id, url) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm import frames
from clickmill.llm.line_dedup import drop_repeated_lines
from clickmill.llm.minhash import SimilarityConfig
from clickmill.llm.mixing import mix_sources
from clickmill.llm.near_dedup import find_near_duplicates
from clickmill.llm.packing import pack_documents
from clickmill.llm.quality import apply_quality_rules
from clickmill.llm.substring_dedup import remove_repeated_passages
from clickmill.llm.tokens import count_tokens
from clickmill.llm.top_k import quantize, top_k
from clickmill.llm.toxicity import fit_toxicity, score_toxicity
from clickmill.llm.url_filter import apply_url_rules

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest matching rule in `URL_RULES`. Unmatched pages are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A third of the labels is held out from training for evaluation."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~_is_held_out())
    )
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return score_toxicity(frames.repartition_if_small(docs), model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 85% Jaccard similarity on three-word shingles, and mark each group's smallest id as kept."""
    return find_near_duplicates(
        frames.repartition_if_small(_read_documents(spark, data_dir)),
        SimilarityConfig(width=3, percent=85),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and list each piece with a checksum of its token ids."""
    return describe_pieces(
        pack_documents(_read_documents(spark, data_dir), capacity=1024)
    )


def describe_pieces(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each piece's document and sequence positions, a checksum of its token ids, and any `extra_cols`."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag documents that pass the base rules and their language's certified cutoffs."""
    verdicts = apply_quality_rules(
        frames.repartition_if_small(_read_documents(spark, data_dir)),
        read_table(spark, data_dir, "labels"),
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same token count with a more balanced source mix and at most four epochs per source."""
    with_counts = count_tokens(
        frames.repartition_if_small(_read_documents(spark, data_dir))
    )
    return mix_sources(
        frames.save(with_counts.select("doc_id", "source", "n_tokens")),
        F.col("n_tokens"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 512-token context."""
    with_counts = count_tokens(
        frames.repartition_if_small(_read_documents(spark, data_dir))
    )
    return with_counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 bytes that occur in an earlier document, and return counts and a text hash."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, data_dir), min_bytes=50
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, with components quantized to 1/64."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines shared by five or more documents from all but the newest, and return counts and a text hash."""
    deduplicated = drop_repeated_lines(
        _read_documents(spark, data_dir), min_chars=40, min_docs=5, keep="last"
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(frames.text(), 256).alias("kept_sha256"),
    )
