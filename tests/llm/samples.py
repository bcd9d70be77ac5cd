"""Small test corpora and helpers. All texts, including the Unicode edge cases, are synthetic."""

import re
from contextlib import redirect_stdout
from io import StringIO
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  two\n\n\n spaces   and a tab\t here ",
    "no\u00a0break \u00a0 \u2003em \u3000wide \x85next \x1cfile \x00nul",
    "É e\u0301 \u0301 ΟΔΟΣ İstanbul 語彙 🙂👩\u200d👩\u200d👧 \U000e0041",
    "a  <|endoftext|> b<|endoftext|><|startoftext|> <|ENDOFTEXT|> <",
    "we'll 'LL 12345 3.14 !!!??? ",
    "ab" * 3000,
]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "TEXT _metadata aside_0 band digest found host ids kept key_hash locator n_words owner place"
    " shard start"
).split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(seed, num_words: int) -> str:
    """Generate a text of random words, nearly all of them unique."""
    rng = Random(seed)
    return " ".join("".join(rng.choices("abcdefghijé", k=6)) for _ in range(num_words))


def replace_words(text: str, *positions: int, mark="") -> str:
    """Replace the words at the given positions with placeholder words."""
    return " ".join(
        f"new{mark}x{i}" if i in positions else w for i, w in enumerate(text.split())
    )


def create_documents_df(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Create a documents DataFrame, with sequential ids from 0 unless `ids` is given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return table(spark, rows, "doc_id long, text string")


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a checkpointed DataFrame with three partitions."""
    return spark.createDataFrame(rows, schema).repartition(3).checkpoint()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with problematic names, including a duplicate name and a NullType column."""
    extra_columns = [lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, "kept")]
    return df.select(*extra_columns, "*", lit(None).alias("a.b"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan of `df` has an operator that runs outside the JVM."""
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
