"""Corpus queries with production settings, run over a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Vocabulary files are looked
up in ``TOKENIZER_DIR``. Archives, token files and models are written to shared scratch storage.
"""

from pyspark.sql import DataFrame, SparkSession

from riskmill.functions.sql import with_columns, project
from riskmill.llm import warc
from riskmill.llm.language_model import train_model
from riskmill.llm.minhash import MinHash
from riskmill.llm.mixing import MixConfig, plan_mix, cycle_weights
from riskmill.llm.near_dedup import find_near_duplicates
from riskmill.llm.neighbours import build_index
from riskmill.llm.packing import pack_pieces, tokenize_into_pieces
from riskmill.llm.quality import evaluate_quality
from riskmill.llm.substring_dedup import remove_duplicate_spans
from riskmill.llm.token_counts import count_tokens
from riskmill.llm.token_files import checksum_token_files, write_token_files
from riskmill.llm.tokenizing import Tokenizer
from riskmill.sources.scratch import new_scratch_path
from riskmill.sources.tables import table_path

SEQUENCE_TOKENS = 4096
SOURCE_MIX = MixConfig(cycle_weights(5, 2, 1), total_share=1.5, max_copies=2)
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
IS_HOLDOUT = "coalesce(crc32(string(doc_id)) % 7 = 2, false)"


def read_corpus_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``sf_dir``."""
    return spark.read.parquet(table_path(sf_dir, table_name))


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back and index the records."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        warc.pages_to_chunks(read_corpus_table(spark, sf_dir, "pages")), archive_dir
    )
    return warc.build_page_index(warc.read_archives(spark, archive_dir))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan how many words to sample from each document for a mix 1.5 times the corpus size."""
    return plan_mix(read_corpus_table(spark, sf_dir, "documents"), SOURCE_MIX)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics and whether it meets its language's certified thresholds."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return evaluate_quality(read_corpus_table(spark, sf_dir, "documents"), labels)


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    token_dir = new_scratch_path(spark, "tokens")
    tokenizer = Tokenizer.load("byte_bpe_50k.json")
    write_token_files(
        read_corpus_table(spark, sf_dir, "documents"), token_dir, tokenizer, end_id=0
    )
    return checksum_token_files(spark, token_dir)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the sequence length."""
    tokenizer = Tokenizer.load("piece_bpe_32k.model")
    counts = count_tokens(read_corpus_table(spark, sf_dir, "documents"), tokenizer)
    return with_columns(counts, over_limit=f"n_tokens > {SEQUENCE_TOKENS}")


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every fiftieth vector."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    return build_index(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and checksum."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    tokenizer = Tokenizer.load(PACKING_VOCABULARY)
    pieces = tokenize_into_pieces(documents, tokenizer, PACKING_END_ID, SEQUENCE_TOKENS)
    return pack_pieces(
        with_columns(pieces, ids_crc32="crc32(ids)").drop("ids"), SEQUENCE_TOKENS
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate long paragraphs and passages, returning each text and its removed spans."""
    return remove_duplicate_spans(read_corpus_table(spark, sf_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicates(
        read_corpus_table(spark, sf_dir, "documents"), MinHash(shingle_words=4)
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on about 6/7 of them."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    model = train_model(
        documents.filter(f"NOT {IS_HOLDOUT}"), new_scratch_path(spark, "ngrams")
    )
    return project(
        model.score(documents),
        "doc_id",
        held_out=IS_HOLDOUT,
        n_tokens="n_tokens",
        n_known="n_known",
        train_tokens=f"{model.train_tokens}L",
        base_score="unigram_score",
        score="score",
        perplexity="perplexity",
    )
