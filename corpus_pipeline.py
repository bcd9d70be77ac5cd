"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of `(spark, docs, sf_dir)`. Every stage except the last preserves its input
columns. See the operator each stage calls for how it handles nulls, empty texts, duplicate rows,
empty tables and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import queries
from touchline.llm.corpus import read_table
from touchline.llm.exact_duplicates import drop_exact_duplicates
from touchline.llm.host_quality import drop_low_quality
from touchline.llm.near_duplicates import drop_near_duplicates
from touchline.llm.packing import pack
from touchline.llm.pseudonyms import get_session_key, with_pseudonyms
from touchline.llm.sketches import SimilarityConfig
from touchline.llm.tokens import get_tokenizer_path
from touchline.storage.scratch import new_scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and all texts from mostly low-quality hosts."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Fully identical rows are also deduplicated."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster, plus all rows with no words or a null id."""
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms in every row and update `n_chars`. Nulls are preserved."""
    return with_pseudonyms(docs, get_session_key(spark))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids into sequence pieces. An empty text yields only the end token."""
    tokenizer_path = get_tokenizer_path(queries.BYTE_TOKENIZER)
    return pack(docs, tokenizer_path, queries.PACKING_END_ID, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("pii", pseudonymise),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table, writing each output to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
