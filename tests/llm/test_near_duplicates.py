"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.comparing import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_words,
    make_random_text,
    with_conflicting_columns,
    split_words,
)
from touchline.llm import near_duplicates
from touchline.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from touchline.llm.sketches import SimilarityConfig, Tile

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def get_shingles(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}


def brute_force_clusters(texts, threshold_percent):
    shingle_sets, labels = [get_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), labels[n], n == labels[n]) for n in range(len(texts))
    ]


def make_edge_case_corpus():
    """Build near-threshold duplicates, star and chain clusters, and boilerplate-heavy texts."""
    rng = Random(3)
    base_text = make_random_text("base", 150)
    long_text = make_random_text("long", 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        long_text,
        replace_words(long_text, *range(0, 20_000, 100)),
    ]
    texts += [
        replace_words(base_text, *rng.sample(range(150), n % 5), mark=n)
        for n in range(90)
    ]
    texts += [
        replace_words(make_random_text("star", 80), 5 + n, mark=n) for n in range(50)
    ] + [make_random_text("star", 80)]
    texts += [
        " ".join(make_random_text("chain", 400).split()[i : i + 100])
        for i in range(0, 240, 6)
    ]
    texts += [
        f"{make_random_text('footer', 100)} {make_random_text(n, 3 + n)}"
        for n in range(50)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent, tile_shingles", [(80, 600_000), (85, 4_000)])
def test_clusters_match_brute_force_regardless_of_tile_size(
    spark, percent, tile_shingles
):
    texts = make_edge_case_corpus()
    config = SimilarityConfig(percent / 100)
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts), config, tile_shingles
    )
    assert values(clusters_df, *COLUMNS) == brute_force_clusters(texts, percent)


def test_skips_cross_tile_comparison_for_texts_sharing_only_boilerplate(
    spark, monkeypatch
):
    cross_tile_ids = set()
    original_link = near_duplicates._link_strays

    def spy(members_df, cross_tile_df, *args):
        cross_tile_ids.update(values(cross_tile_df, "doc_id"))
        return original_link(members_df, cross_tile_df, *args)

    monkeypatch.setattr(near_duplicates, "_link_strays", spy)
    texts = [
        f"{make_random_text('footer', 100)} {make_random_text(n, 30)}"
        for n in range(300)
    ]
    texts += [replace_words(text, 129) for text in texts[:20]]
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts), tile_shingles=4_000
    )
    assert values(clusters_df, *COLUMNS) == brute_force_clusters(texts, 80)
    assert cross_tile_ids and not any(
        20 <= doc_id < 300 for (doc_id,) in cross_tile_ids
    )


@pytest.mark.parametrize("size", [20, 60, 100, 2000])
def test_links_pair_at_threshold_but_not_below(size):
    rng = np.random.default_rng(size)
    for _ in range(200):
        hashes = rng.integers(-(2**63), 2**63, size)
        for overlap, should_link in (
            (size * 85 // 100, True),
            (size * 85 // 100 - 1, False),
        ):
            tile = Tile(
                [np.sort(hashes[1:]), np.sort(hashes[: overlap + 1])],
                SimilarityConfig(0.85),
            )
            labels = tile.link(np.arange(2), np.arange(2))
            assert (labels[0] == labels[1]) == should_link


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    text = make_random_text(1, 100)
    texts = [text, text, replace_words(text, 0), text, None, None]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, ids=[1, 1, 2, None, 3, 4])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id or 0 for row in deduped_df.collect()) == [0, 1, 3, 4]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="larger sketch"):
        SimilarityConfig(threshold=0.2, sketch_size=16)
