"""Plan a Hamming-distance search over 64-bit fingerprints using the generalised pigeonhole principle.

The bits are split into partitions, each allocated a number of *units*: its distance threshold plus one. If the units
sum to the maximum distance plus one, any two fingerprints within that distance have a partition where their Hamming
distance is less than its units. A fingerprint therefore probes only the keys within each partition's threshold and
skips partitions with zero units. Units are allocated per fingerprint to minimise the expected number of candidates.
See Qin et al., "GPH: Similarity Search in Hamming Space", 2018.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np

BITS = 64
# Shuffling one probe costs about as much as comparing this many candidates.
PROBE_COST = 400
# Wider partitions are split into blocks with separate histograms, which are assumed to be independent.
_BLOCK_BITS = 16
_PROBES_PER_STEP = 2**18


def compute_bit_agreement(fingerprints: np.ndarray) -> np.ndarray:
    """Return, for each pair of bits, the number of fingerprints where they agree minus the number where they differ."""
    signs = 2.0 * (fingerprints[:, None] >> np.arange(BITS) & 1) - 1
    return signs.T @ signs


def partition_bits(agreement: np.ndarray, max_distance: int) -> list[list[int]]:
    """Group correlated bits so that a skewed partition can be skipped and the others are more selective."""
    unassigned, partitions = list(range(BITS)), []
    correlation = np.abs(agreement)
    for chunk in np.array_split(
        np.arange(BITS), _choose_partition_count(agreement[0, 0], max_distance)
    ):
        bits: list[int] = []
        for _ in chunk:
            bits.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, bits or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(bits)
    return partitions


def compute_block_histograms(
    fingerprints: np.ndarray, partitions: list[list[int]]
) -> np.ndarray:
    """Return the concatenated value histograms of all bit blocks."""
    blocks = [block for bits in partitions for block in _split_into_blocks(bits)]
    return np.concatenate(
        [
            np.bincount(project_bits(fingerprints, block), minlength=2 ** len(block))
            for block in blocks
        ]
    )


def project_bits(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    """Pack the selected bits of each fingerprint into an integer key."""
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


class ProbePlan:
    """Selects the keys each fingerprint must probe, given ``compute_block_histograms`` over all fingerprints."""

    def __init__(
        self, partitions: list[list[int]], histograms: np.ndarray, max_distance: int
    ):
        self.partitions = partitions
        self._units = max_distance + 1
        self._shares = []
        for bits in partitions:
            self._shares.append([])
            for block in _split_into_blocks(bits):
                counts, histograms = np.split(histograms, [2 ** len(block)])
                self._total = max(counts.sum(), 1)
                self._shares[-1].append(
                    _compute_distance_distribution(counts / self._total, max_distance)
                )

    def candidates(self, fingerprints: np.ndarray, partition: int) -> np.ndarray:
        """Estimate each fingerprint's candidate count in a partition for every possible number of units."""
        counts_by_distance = np.zeros((self._units, len(fingerprints)))
        counts_by_distance[0] = self._total
        for block, distribution in zip(
            _split_into_blocks(self.partitions[partition]), self._shares[partition]
        ):
            probs = distribution[:, project_bits(fingerprints, block)]
            counts_by_distance = np.array(
                [
                    (counts_by_distance[: d + 1] * probs[d::-1]).sum(axis=0)
                    for d in range(self._units)
                ]
            )
        return np.vstack(
            [np.zeros(len(fingerprints)), counts_by_distance.cumsum(axis=0)]
        )

    def allocate(self, fingerprints: np.ndarray) -> np.ndarray:
        """Find each fingerprint's minimum-cost allocation of units to partitions using dynamic programming."""
        unit_counts = np.arange(self._units + 1)
        min_cost = np.full((len(unit_counts), len(fingerprints)), np.inf)
        min_cost[0] = 0
        choices = []
        for partition, bits in enumerate(self.partitions):
            probe_counts = np.array(
                [_hamming_ball_size(len(bits), units) for units in unit_counts]
            )
            cost = (
                self.candidates(fingerprints, partition)
                + PROBE_COST * probe_counts[:, None]
            )
            options = [cost[: total + 1] + min_cost[total::-1] for total in unit_counts]
            choices.append(np.array([option.argmin(axis=0) for option in options]))
            min_cost = np.array([option.min(axis=0) for option in options])
        units = np.zeros((len(choices), len(fingerprints)), np.int64)
        for partition in reversed(range(len(choices))):
            units[partition] = choices[partition][
                self._units - units.sum(axis=0), np.arange(len(fingerprints))
            ]
        return units

    def entries(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield batches of index entries and probes as ``(buckets, fingerprints, is_probe)``."""
        for partition, (bits, allocated) in enumerate(
            zip(self.partitions, self.allocate(fingerprints))
        ):
            buckets = partition << BITS // 2 | project_bits(fingerprints, bits)
            yield buckets, fingerprints, False
            for units in np.unique(allocated[allocated > 0]):
                flip_masks = _build_flip_masks(len(bits), units)
                rows = np.flatnonzero(allocated == units)
                for batch in np.array_split(
                    rows,
                    min(len(rows), -(-len(rows) * len(flip_masks) // _PROBES_PER_STEP)),
                ):
                    yield (buckets[batch, None] ^ flip_masks).ravel(), np.repeat(
                        fingerprints[batch], len(flip_masks)
                    ), True


def _choose_partition_count(num_fingerprints: float, max_distance: int) -> int:
    """Return the lowest-cost partition count for uniformly distributed fingerprints. Larger inputs need wider keys."""

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        num_probes = sum(
            _hamming_ball_size(width, (max_distance + 1 + i) // num_partitions)
            for i in range(num_partitions)
        )
        return (
            PROBE_COST * (num_partitions + num_probes)
            + num_probes * num_fingerprints / 2**width
        )

    return min(range(2, max(max_distance + 1, 2) + 1), key=estimate_cost)


def _hamming_ball_size(width: int, units: int) -> int:
    return sum(math.comb(width, distance) for distance in range(units))


def _build_flip_masks(width: int, units: int) -> np.ndarray:
    bit_masks = [1 << bit for bit in range(width)]
    return np.array(
        [
            sum(subset)
            for distance in range(units)
            for subset in combinations(bit_masks, distance)
        ]
    )


def _split_into_blocks(bits: list[int]) -> list[list[int]]:
    return [
        block.tolist() for block in np.array_split(bits, -(-len(bits) // _BLOCK_BITS))
    ]


def _compute_distance_distribution(
    frequencies: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return a table whose ``[d, v]`` entry is the fraction of values at Hamming distance exactly ``d`` from ``v``."""
    table = np.zeros((max_distance + 1, len(frequencies)), np.float32)
    table[0] = frequencies
    for bit in range(len(frequencies).bit_length() - 1):
        table[1:] += table[:-1, np.arange(len(frequencies)) ^ 1 << bit]
    return table
