"""Five-stage pipeline that converts raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and accepts an empty DataFrame. All stages except the
last preserve their input columns, including extra columns with arbitrary names.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskmill.functions.sql import with_columns
from riskmill.llm.frames import stored
from riskmill.llm.mixing import mix_documents
from riskmill.llm.near_dedup import drop_near_duplicates
from riskmill.llm.packing import pack_pieces, tokenize_into_pieces
from riskmill.llm.quality import calibrate_thresholds, keep_good_documents
from riskmill.llm.queries import (
    PACKING_END_ID,
    PACKING_VOCABULARY,
    SEQUENCE_TOKENS,
    SOURCE_MIX,
    read_corpus_table,
)
from riskmill.llm.substring_dedup import deduplicate_substrings
from riskmill.llm.tokenizing import Tokenizer
from riskmill.session import build_session
from riskmill.sources.files import validate_safe_to_overwrite


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality rules calibrated on ``labels``. Also drops null and empty texts."""
    return keep_good_documents(
        docs, calibrate_thresholds(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Rows with no words or no ID are not clustered."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate paragraphs and substrings, drop emptied documents, and recompute ``n_chars``."""
    return with_columns(deduplicate_substrings(docs), n_chars="bigint(length(text))")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times, preserving its ID. Drops texts with no words."""
    return mix_documents(docs, SOURCE_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning chunks with 16-bit ``ids`` and sequence positions."""
    tokenizer = Tokenizer.load(PACKING_VOCABULARY)
    chunks_df = tokenize_into_pieces(
        docs, tokenizer, PACKING_END_ID, SEQUENCE_TOKENS, tokenizer.id_type
    )
    return pack_pieces(chunks_df, SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", drop_copies),
    ("substring_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_path", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    validate_safe_to_overwrite(spark, args.output_path)
    run(spark, args.data_dir).write.parquet(args.output_path, mode="append")


if __name__ == "__main__":
    main()
