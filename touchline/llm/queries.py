"""Queries that run each step with production settings on `documents` and `conversations`.

Steps with large outputs report a checksum instead of the full output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    regexp_replace,
    sha2,
    size,
    trim,
)

from touchline.llm import byte_pairs
from touchline.llm.chats import format_chats
from touchline.llm.corpus import read_table
from touchline.llm.exact_duplicates import exact_duplicate_groups
from touchline.llm.host_quality import evaluate_quality
from touchline.llm.line_runs import remove_repeated_line_runs
from touchline.llm.near_duplicates import cluster_near_duplicates
from touchline.llm.packing import pack
from touchline.llm.passages import remove_repeated_passages
from touchline.llm.pseudonyms import pseudonymise, get_session_key
from touchline.llm.sketches import SimilarityConfig
from touchline.llm.token_files import read_token_files, write_token_files
from touchline.llm.tokens import get_tokenizer_path
from touchline.storage.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
PACKING_END_ID = 1
FILES_END_ID = 2


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on five-word shingles."""
    docs_df = read_table(spark, sf_dir, "documents")
    return cluster_near_duplicates(
        docs_df, SimilarityConfig(threshold=0.85, shingle_words=5)
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and flag the one to keep."""
    groups_df = exact_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return checksums of each document's token ids and of the text decoded from them."""
    docs_df = read_table(spark, sf_dir, "documents")
    return byte_pairs.encode(
        docs_df, get_tokenizer_path(BYTE_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def host_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, with document- and source-level filter results."""
    return evaluate_quality(read_table(spark, sf_dir, "documents"))


def pseudonymised_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms."""
    return pseudonymise(read_table(spark, sf_dir, "documents"), get_session_key(spark))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    docs_df = read_table(spark, sf_dir, "documents")
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    return pack(
        docs_df, tokenizer_path, PACKING_END_ID, SEQUENCE_TOKENS, with_ids=False
    )


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's offset and checksum."""
    docs_df = read_table(spark, sf_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        docs_df, get_tokenizer_path(WORD_TOKENIZER), FILES_END_ID, output_dir
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def maximal_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format conversations for training, dropping those that are a prefix of another."""
    return format_chats(read_table(spark, sf_dir, "conversations"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows, and checksum the remaining words."""
    deduped_df = remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), width=35
    )
    normalized_text = trim(regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "))
    checksum = sha2(normalized_text, 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", checksum)


def repeated_line_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove previously seen lines and runs of lines from each document."""
    return remove_repeated_line_runs(
        read_table(spark, sf_dir, "documents"), min_lines=1
    )
