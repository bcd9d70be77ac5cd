"""Test quality metrics against brute force, and host filtering on hand-checked synthetic hosts."""

import re
from collections import Counter
from random import Random

import pytest

from tests.comparing import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_random_text,
    table,
    with_conflicting_columns,
    split_words,
)
from touchline.llm import host_quality
from touchline.llm.host_quality import (
    QUALITY_METRICS,
    fit_beta_prior,
    drop_low_quality,
    evaluate_quality,
)

SCHEMA = "doc_id long, text string, source string"


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def create_host_documents(spark, **counts_by_host):
    rows = [
        (text, host)
        for host, (failures, passes) in counts_by_host.items()
        for text in ["junk"] * failures
        + [make_random_text(n, 20) for n in range(passes)]
    ]
    return table(spark, [(n, *row) for n, row in enumerate(rows)], SCHEMA)


def test_metrics_match_brute_force(spark):
    rng = Random(1)
    texts = EDGE_CASE_TEXTS + [make_random_text(1, 30_000) * 2]
    texts += [
        "".join(rng.choices(["a ", "b# ", "\n", " ", "é|"], k=n)) for n in range(150)
    ]
    quality_df = evaluate_quality(
        table(spark, [(n, text, "h") for n, text in enumerate(texts)], SCHEMA)
    )
    assert values(quality_df, "doc_id", *QUALITY_METRICS) == [
        (n, *compute_expected_metrics(t)) for n, t in enumerate(texts)
    ]


def test_base_rules_at_threshold_boundaries(spark):
    repeated_phrase = f"{make_random_text(1, 5)} {make_random_text(1, 5)} "
    texts = [
        make_random_text(1, 9),
        make_random_text(1, 10),
        repeated_phrase + make_random_text(2, 40),
        repeated_phrase + make_random_text(2, 39),
    ]
    quality_df = evaluate_quality(
        table(spark, [(n, text, None) for n, text in enumerate(texts)], SCHEMA)
    )
    assert values(quality_df.where("kept AND NOT base_failed"), "doc_id") == [
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_rejects_host_only_with_sufficient_evidence(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(host_quality, "BROADCAST_BYTES", broadcast_bytes)
    good_hosts = {f"good{n}": (1, 19) for n in range(12)}
    docs_df = create_host_documents(spark, spam=(90, 10), unlucky=(3, 1), **good_hosts)
    quality_df = evaluate_quality(docs_df)
    assert set(values(quality_df.where("host_rejected"), "host", "kept")) == {
        ("spam", False)
    }
    rates = dict(values(quality_df, "host", "host_failure_rate"))
    assert 0.05 < rates["good0"] < rates["unlucky"] < 0.6 and 0.85 < rates["spam"] < 0.9
    assert values(drop_low_quality(docs_df), "doc_id") == values(
        quality_df.where("kept"), "doc_id"
    )
    assert quality_df.where("kept").count() == 12 * 19 + 1


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = Random(2)
    sizes_and_rates = [(rng.randint(2, 60), rng.betavariate(2, 8)) for _ in range(5000)]
    host_counts = [
        (n, sum(rng.random() < rate for _ in range(n))) for n, rate in sizes_and_rates
    ]
    prior = fit_beta_prior(table(spark, host_counts, "documents long, failures long"))
    assert prior == pytest.approx((0.2, 10), rel=0.1)


def test_does_not_reject_only_host_in_corpus(spark):
    assert drop_low_quality(create_host_documents(spark, only=(90, 10))).count() == 10


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    text = make_random_text(1, 20)
    rows = [(1, text, "https://WWW.Example.org/a"), (None, text, None), (2, None, " ")]
    docs_df = with_conflicting_columns(table(spark, rows + rows[:1], SCHEMA))
    assert values(evaluate_quality(docs_df), "doc_id", "host", "kept") == [
        (None, None, True),
        (1, "example.org", True),
        (1, "example.org", True),
        (2, None, False),
    ]
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and filtered_df.count() == 3


def test_handles_empty_input(spark):
    assert evaluate_quality(table(spark, [], SCHEMA)).collect() == []
