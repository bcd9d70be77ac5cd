"""Win probabilities when all contenders add independent draws from the same score distribution.

The distribution of the sum of the draws is computed by FFT rather than simulation. Contenders are
independent, so the probability that all finish at or below a total is the product of their CDFs.
The cost therefore scales with a league's number of distinct totals, not its number of members.
"""

import numpy as np

# Both tails of the distribution are truncated at this cumulative probability.
EPSILON = 1e-12

# Sums that would span more points than this are quantized to a coarser grid.
MAX_GRID_SIZE = 1 << 21


class RemainingPointsDistribution:
    """Distribution of the sum of `draws` samples from `scores`, weighted by `counts`."""

    def __init__(self, scores: np.ndarray, counts: np.ndarray, draws: int):
        shifted_scores = scores - scores.min()
        self.unit = draws * int(shifted_scores.max()) // MAX_GRID_SIZE + 1
        bins = np.rint(shifted_scores / self.unit).astype(np.int64) * (draws > 0)
        draw_pmf = np.bincount(bins, counts) / counts.sum()
        grid_size = draws * (len(draw_pmf) - 1) + 1
        fft_size = 1 << grid_size.bit_length()
        pmf = np.fft.irfft(np.fft.rfft(draw_pmf, fft_size) ** draws, fft_size)[
            :grid_size
        ].clip(0)

        in_support = (pmf.cumsum() > EPSILON) & (pmf[::-1].cumsum()[::-1] > EPSILON)
        cdf = pmf[in_support].cumsum()
        self._log_at_most = np.log(cdf / cdf[-1])
        self._exactly_given_at_most = pmf[in_support] / cdf

    def win_chances(
        self, totals: np.ndarray, contender_counts: np.ndarray
    ) -> np.ndarray:
        """Return the probability that a contender on each total finishes first, including ties.

        For each final total the leader can reach, multiply the probability that everyone finishes
        at or below it by the conditional probability that this contender equals it, then sum.
        """
        deficits = np.rint((totals.max() - totals) / self.unit).astype(np.int64)
        log_joint_cdf = np.zeros(len(self._log_at_most))
        for deficit, count in zip(deficits, contender_counts, strict=True):
            log_cdf = self._log_at_most[deficit:]
            log_joint_cdf[: len(log_cdf)] += count * log_cdf
        joint_cdf = np.exp(log_joint_cdf)
        conditional_probs = (
            self._exactly_given_at_most[deficit:] for deficit in deficits
        )
        return (
            np.array([p @ joint_cdf[: len(p)] for p in conditional_probs])
            .round(9)
            .clip(0, 1)
        )
