"""Document-level and host-level quality filters.

If most of a host's documents are low quality, the rest are suspect too. Small samples, such as
three failures out of three, are weak evidence, so each host's failure rate is shrunk towards a beta
prior fitted to all hosts. A host is rejected only when the evidence is strong.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    sqrt,
    trim,
    try_parse_url,
    var_pop,
)

from touchline.llm.corpus import (
    alias_passthrough_columns,
    restore_columns,
    text_or_empty,
)
from touchline.llm.ragged import (
    get_bytes_and_offsets,
    interval_mask,
    duplicate_mask,
    owners,
    run_start_mask,
    slice_by_size,
    segment_sums,
)
from touchline.llm.words import WordBatch
from touchline.operators.skew import adaptive_skew_join
from touchline.storage.scratch import checkpoint

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WIDTH = 5
# Lower and upper bounds on the prior strength, as an equivalent number of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e6
BROADCAST_BYTES = 8 << 20


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document; any failure counts against its host."""

    least_words: int = 10
    most_repeat_percent: int = 20
    most_symbols_per_100_words: int = 10
    most_duplicate_lines_per_100_words: int = 5
    mean_word_length: tuple[int, int] = (2, 15)
    most_host_failure_rate: float = 0.5
    standard_deviations: float = 2.0

    def base_failed(self) -> Column:
        """Flag documents that are too short or too repetitive."""
        word_count = col("n_words")
        is_repetitive = (
            100 * col("n_repeat_words") > self.most_repeat_percent * word_count
        )
        return (word_count < self.least_words) | is_repetitive

    def any_failed(self) -> Column:
        """Flag documents that fail the base, symbol, duplicate line or mean word length rules."""
        word_count, (min_length, max_length) = col("n_words"), self.mean_word_length
        return (
            self.base_failed()
            | (100 * col("n_symbols") > self.most_symbols_per_100_words * word_count)
            | (
                100 * col("n_dup_lines")
                > self.most_duplicate_lines_per_100_words * word_count
            )
            | ~col("word_chars").between(
                min_length * word_count, max_length * word_count
            )
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics, host status and `kept` for each row of `docs(doc_id, text, source)`.

    `source` is a host name or a URL. Rows without one have a null `host` and are checked only
    against the base rules. Null or empty text has no words and fails. All rows are counted,
    including duplicates and rows with a null `doc_id`.
    """
    metrics = _with_quality_metrics(
        alias_passthrough_columns(docs, "doc_id", "text", "source")
    )
    metrics = checkpoint(metrics.select("doc_id", "host", *QUALITY_METRICS))
    evaluated = adaptive_skew_join(
        metrics, evaluate_hosts(metrics, rules), ["host"], "left"
    )
    is_host_rejected = coalesce("host_rejected", lit(False))
    return evaluated.select(
        "doc_id",
        *QUALITY_METRICS,
        rules.base_failed().alias("base_failed"),
        (~rules.base_failed() & ~is_host_rejected).alias("kept"),
        "host",
        "host_failure_rate",
        is_host_rejected.alias("host_rejected"),
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_quality` keeps, preserving all columns.

    Metrics are computed twice, once to evaluate hosts and once to filter documents. That is cheaper
    than shuffling the texts for a join, which happens only with too many rejected hosts to broadcast.
    """
    with_metrics = _with_quality_metrics(
        alias_passthrough_columns(docs, "text", "source")
    )
    rejected_hosts = (
        evaluate_hosts(with_metrics, rules).where("host_rejected").select("host")
    )
    size_bytes = (
        rejected_hosts.agg(F.sum(octet_length("host") + lit(32))).first()[0] or 0
    )
    if size_bytes <= BROADCAST_BYTES:
        rejected_hosts = broadcast(rejected_hosts)
    filtered = adaptive_skew_join(
        with_metrics.where(~rules.base_failed()), rejected_hosts, ["host"], "anti"
    )
    return restore_columns(filtered, docs, "text", "source")


def evaluate_hosts(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each host's smoothed `host_failure_rate` and its `host_rejected` flag.

    A host is rejected if the rate's lower bound exceeds both the threshold and the prior mean.
    """
    host_counts = checkpoint(
        metrics.where(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("documents"),
            count_if(rules.any_failed()).alias("failures"),
        )
    )
    prior_mean, prior_strength = fit_beta_prior(host_counts)
    weight = col("documents") + prior_strength
    rate = (col("failures") + prior_mean * prior_strength) / weight
    lower_bound = rate - rules.standard_deviations * sqrt(
        rate * (1 - rate) / (weight + 1)
    )
    return host_counts.select(
        "host",
        F.round(rate, 6).alias("host_failure_rate"),
        (lower_bound > max(rules.most_host_failure_rate, prior_mean)).alias(
            "host_rejected"
        ),
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to `host_counts(documents, failures)` and return its mean and strength.

    Uses the method of moments. Failure rates vary due to both sampling noise and real differences
    between hosts. The more variance sampling noise explains, the stronger the prior.
    """
    rate = col("failures") / col("documents")
    moments = host_counts.agg(avg(rate), var_pop(rate), avg(1 / col("documents")))
    mean, variance, sampling_factor = moments.first()
    if not mean or mean == 1 or sampling_factor == 1:
        return mean or 0.0, STRONGEST_PRIOR
    overdispersion = (variance / (mean * (1 - mean)) - sampling_factor) / (
        1 - sampling_factor
    )
    strength = 1 / overdispersion - 1 if overdispersion > 0 else STRONGEST_PRIOR
    return mean, min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR)


def _with_quality_metrics(df: DataFrame) -> DataFrame:
    source = trim(col("source").cast("string"))
    hostname = lower(coalesce(try_parse_url(source, lit("HOST")), source))
    host = nullif(regexp_replace(hostname, r"^www\.", ""), lit(""))
    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it into filters on its output.
    metrics_udf = arrow_udf(
        _compute_metrics, ", ".join(f"{m} long" for m in QUALITY_METRICS)
    ).asNondeterministic()
    with_metrics = df.withColumn("host", host).withColumn(
        "measures", metrics_udf(text_or_empty())
    )
    return with_metrics.select("*", "measures.*")


def _compute_metrics(texts: pa.Array) -> pa.Array:
    row_slices = slice_by_size(np.diff(get_bytes_and_offsets(texts)[1]))
    return pa.concat_arrays(
        [_compute_slice_metrics(texts[row_slice]) for row_slice in row_slices]
    )


def _compute_slice_metrics(texts: pa.Array) -> pa.StructArray:
    words = WordBatch(texts)
    word_lengths = pc.utf8_length(words.vocabulary.view(pa.string())).to_numpy()
    symbol_counts = pc.count_substring_regex(
        words.vocabulary, SYMBOL_PATTERN
    ).to_numpy()
    columns = [
        words.counts,
        segment_sums(word_lengths[words.ids], words.bounds),
        segment_sums(symbol_counts[words.ids], words.bounds),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
    ]
    return pa.StructArray.from_arrays(columns, QUALITY_METRICS)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    order = np.argsort(line_ids, kind="stable")
    duplicate_indices = order[~run_start_mask(line_ids[order], text_indices[order])]
    return np.bincount(text_indices[duplicate_indices], minlength=len(texts))


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    """Count the words covered by repeated n-grams within each text.

    Candidates are found by hash, then verified word by word to rule out collisions.
    """
    starts = words.window_starts(REPEAT_WIDTH)
    text_indices = owners(starts, words.bounds)
    is_candidate = duplicate_mask(
        words.hashes(starts, starts + REPEAT_WIDTH) + text_indices.astype(np.uint64)
    )
    starts = starts[is_candidate]
    ngrams = np.column_stack(
        [
            text_indices[is_candidate],
            words.ids[starts[:, None] + np.arange(REPEAT_WIDTH)],
        ]
    )
    _, ngram_ids, counts = np.unique(
        ngrams, axis=0, return_inverse=True, return_counts=True
    )
    starts = starts[counts[ngram_ids.ravel()] > 1]
    return segment_sums(
        interval_mask(starts, starts + REPEAT_WIDTH, len(words.ids)), words.bounds
    )
