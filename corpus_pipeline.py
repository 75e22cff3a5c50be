"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's full output and `sf_dir` is the corpus
directory. All stages but the last preserve the columns of `docs`. Stage 1 drops null and empty texts, and stage 3 drops
duplicate rows. A row without an ID is never treated as a duplicate of another text. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.llm import frames
from clickmill.llm.line_dedup import drop_repeated_lines
from clickmill.llm.minhash import SimilarityConfig
from clickmill.llm.mixing import mix_sources
from clickmill.llm.near_dedup import drop_near_duplicates
from clickmill.llm.packing import pack_documents
from clickmill.llm.plans import describe_pieces, read_table
from clickmill.llm.quality import apply_quality_rules
from clickmill.llm.tokens import token_count
from clickmill.runtime import build_session, scratch_scope


def _with_original(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns and nest the full row in `original`, so added columns cannot overwrite it."""
    return docs.select("doc_id", "text", *columns, F.struct("*").alias("original"))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the thresholds validated against the corpus labels."""
    evaluated_df = apply_quality_rules(
        _with_original(frames.repartition_if_small(docs), "lang"),
        read_table(spark, sf_dir, "labels"),
    )
    return evaluated_df.where("kept").select("original.*")


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines shared by five or more documents from all but the newest, then drop documents left empty."""
    deduplicated_df = drop_repeated_lines(
        _with_original(docs), min_chars=40, min_docs=5, keep="last"
    )
    updated_row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return (
        deduplicated_df.where("n_dropped < n_lines")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, using five-word shingles and 80% similarity."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, percent=80))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement to an 80% token budget, mainly downsampling the large sources."""
    sampled_df = mix_sources(
        _with_original(docs, "source"), token_count(), max_epochs=1, budget_share=0.8
    )
    return sampled_df.select("original.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences. Each output row is a document chunk with its token IDs."""
    return describe_pieces(pack_documents(docs, capacity=1024), "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, checkpointing each stage's output to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as retain:
            docs = retain(frames.save, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus folder's documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
