"""Shingle sets, bottom-k sketches, and pairwise comparison of a tile of documents in one task."""

from dataclasses import dataclass
from itertools import accumulate
from math import comb
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from touchline.llm.ragged import (
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    segment_sums,
)
from touchline.llm.words import WordBatch

Counts = TypeVar("Counts", np.ndarray, Column)
_MILLION = 10**6


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two documents are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `threshold`. A sketch holds a set's `sketch_size` smallest hashes. The
    false negative rate is below `miss_chance` at the threshold, and far lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )
        if self.least_agreement() < 1:
            raise ValueError("this threshold and miss chance need a larger sketch")

    def reached(self, intersection_size: Counts, union_size: Counts) -> Counts:
        """Check whether the Jaccard similarity meets the threshold, in exact integer arithmetic."""
        return (
            _MILLION * intersection_size
            >= round(_MILLION * self.threshold) * union_size
        )

    def least_agreement(self) -> int:
        """Return how many union sketch values a pair must share to qualify for exact comparison.

        Each is shared with probability equal to the similarity, so this is a binomial quantile.
        """
        size, p = self.sketch_size, self.threshold
        pmf = (comb(size, n) * p**n * (1 - p) ** (size - n) for n in range(size))
        return sum(cdf <= self.miss_chance for cdf in accumulate(pmf))


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. The first k form its sketch.

    ASCII letters are lowercased first. A text with fewer than `width` words yields one shingle, and
    a text with no words yields none.
    """
    words = WordBatch(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    hashes = words.hashes(starts, starts + np.repeat(widths, shingle_counts)).view(
        np.int64
    )
    sorted_hashes = map(
        np.sort, np.split(hashes, sizes_to_offsets(shingle_counts)[1:-1])
    )
    return [values[run_start_mask(values)] for values in sorted_hashes]


class Tile:
    """A block of non-empty shingle sets, with each hash replaced by its dense rank in the block."""

    def __init__(self, shingle_sets: list[np.ndarray], config: SimilarityConfig):
        self.size = config.sketch_size
        self.least_agreement = config.least_agreement()
        self.reached = config.reached
        self.lengths = np.array([len(values) for values in shingle_sets])
        self.bounds = sizes_to_offsets(self.lengths)
        _, self.ranks, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        self.sharable = segment_sums(doc_freqs[self.ranks] > 1, self.bounds)
        self.padding = len(doc_freqs)
        self.sketches = np.full((len(shingle_sets), self.size), self.padding)
        self.sketches[np.arange(self.size) < self.lengths[:, None]] = self.ranks[
            concat_ranges(self.bounds[:-1], np.minimum(self.lengths, self.size))
        ]

    def link(self, labels: np.ndarray, probes: np.ndarray) -> np.ndarray:
        """Merge the sets' cluster `labels` wherever one of the `probes` is similar to another set.

        Pairs already in the same cluster are skipped, so a large duplicate cluster takes one pass.
        """
        labels, unvisited = labels.copy(), np.ones(len(labels), bool)
        in_probe = np.zeros(self.padding + 1, bool)
        for probe in probes:
            unvisited[probe] = False
            candidates = np.flatnonzero(unvisited & (labels != labels[probe]))
            max_overlap = np.minimum(self.sharable[candidates], self.sharable[probe])
            candidates = candidates[self._similar(probe, candidates, max_overlap)]
            if not len(candidates):
                continue
            probe_ranks = self.ranks[self.bounds[probe] : self.bounds[probe + 1]]
            in_probe[probe_ranks] = True
            candidates = candidates[self._estimate_passes(probe, candidates, in_probe)]
            candidates = candidates[
                self._similar(
                    probe, candidates, self._intersections(candidates, in_probe)
                )
            ]
            in_probe[probe_ranks] = False
            labels[np.isin(labels, labels[candidates])] = labels[probe]
        return labels

    def _similar(
        self, probe: int, candidates: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return self.reached(
            overlap, self.lengths[probe] + self.lengths[candidates] - overlap
        )

    def _estimate_passes(
        self, probe: int, candidates: np.ndarray, in_probe: np.ndarray
    ) -> np.ndarray:
        """Check whether each pair of sketches shares enough of its union's k smallest values."""
        candidate_sketches = self.sketches[candidates]
        is_shared = in_probe[candidate_sketches]
        candidate_only = ~is_shared & (candidate_sketches != self.padding)
        probe_sketch = self.sketches[probe, : self.lengths[probe]]
        union_rank = np.searchsorted(
            probe_sketch, candidate_sketches, side="right"
        ) + candidate_only.cumsum(axis=1)
        match_counts = (
            is_shared
            & (candidate_sketches <= probe_sketch[-1])
            & (union_rank <= self.size)
        ).sum(axis=1)
        union_size = np.minimum(
            len(probe_sketch) + candidate_only.sum(axis=1), self.size
        )
        return match_counts * self.size >= self.least_agreement * union_size

    def _intersections(
        self, candidates: np.ndarray, in_probe: np.ndarray
    ) -> np.ndarray:
        lengths = self.lengths[candidates]
        return segment_sums(
            in_probe[self.ranks[concat_ranges(self.bounds[candidates], lengths)]],
            sizes_to_offsets(lengths),
        )
