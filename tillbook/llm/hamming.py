"""Cluster 64-bit fingerprints into connected components by Hamming distance.

Fingerprints are compared within the buckets planned by ``tillbook.llm.pigeonhole``. Skewed buckets are split into tiles
of bounded size, and each tile emits a spanning forest of its matching pairs instead of every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.passes import map_slices, sum_slices
from tillbook.llm.pigeonhole import (
    BITS,
    ProbePlan,
    compute_bit_agreement,
    compute_block_histograms,
    partition_bits,
)
from tillbook.llm.ragged import unpack_lists
from tillbook.operators.components import connected_components
from tillbook.operators.lookups import LookupTable
from tillbook.operators.shaping import estimate_file_count, limit_output_partitions
from tillbook.storage import materialize

# Approximate number of probes, and of bucket members, compared in one tile.
TILE_SIZE = 1024
# Number of edges a task contracts at a time before the distributed connected components step.
EDGES_PER_TASK = 1_000_000
_EDGE_SCHEMA = "node long, root long"


def find_hamming_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Label each ``fingerprint`` that has a neighbour with its ``component``, the smallest connected fingerprint.

    The input must be a single materialized column of distinct values. No pair within ``max_distance`` bits is missed.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")
    plan = plan_probes(fingerprints, max_distance)

    def assign_buckets(values: pa.Array) -> Iterator[dict[str, np.ndarray]]:
        for buckets, members, is_probe in plan.entries(values.to_numpy()):
            yield {
                "bucket": buckets,
                "fingerprint": members,
                "is_probe": np.full(len(members), is_probe),
            }

    def find_edges(
        probe_lists: pa.Array, member_lists: pa.Array
    ) -> Iterator[dict[str, np.ndarray]]:
        forests = [np.empty((2, 0), np.int64)]
        for probes, members in zip(_iter_lists(probe_lists), _iter_lists(member_lists)):
            rows, columns = np.nonzero(
                np.bitwise_count((probes[:, None] ^ members).view(np.uint64))
                <= max_distance
            )
            # Each pair is found in both directions, so keep only one.
            descending = probes[rows] > members[columns]
            if descending.any():
                forests.append(
                    _build_star_forest(
                        np.stack(
                            [probes[rows[descending]], members[columns[descending]]]
                        )
                    )
                )
        yield _to_edge_columns(forests)

    tiles = _build_tiles(
        map_slices(
            fingerprints,
            assign_buckets,
            "bucket long, fingerprint long, is_probe boolean",
        )
    )
    edges = _contract_edges(
        materialize(
            limit_output_partitions(
                map_slices(tiles, find_edges, _EDGE_SCHEMA),
                estimate_file_count(fingerprints),
            )
        )
    )
    return connected_components(edges, "node", "root").withColumnRenamed(
        "node", "fingerprint"
    )


def plan_probes(fingerprints: DataFrame, max_distance: int) -> ProbePlan:
    """Build a probe plan from the bit statistics of all fingerprints."""
    agreement = sum_slices(
        fingerprints,
        lambda values: compute_bit_agreement(values.to_numpy()).ravel(),
        BITS * BITS,
    )
    partitions = partition_bits(agreement.reshape(BITS, BITS), max_distance)
    n_bins = len(compute_block_histograms(np.empty(0, np.int64), partitions))
    histograms = sum_slices(
        fingerprints,
        lambda values: compute_block_histograms(values.to_numpy(), partitions),
        n_bins,
    )
    return ProbePlan(partitions, histograms, max_distance)


def _build_tiles(entries: DataFrame) -> DataFrame:
    """Build tiles of ``probes`` and ``members`` that cover each probe-member pair in a bucket once."""
    is_probe = F.col("is_probe")
    grid_sizes = entries.groupBy("bucket").agg(
        F.greatest(F.ceil(F.count_if(is_probe) / TILE_SIZE), F.lit(1)).alias("rows"),
        F.greatest(F.ceil(F.count_if(~is_probe) / TILE_SIZE), F.lit(1)).alias(
            "columns"
        ),
    )
    skewed_buckets = LookupTable(grid_sizes.where("rows > 1 OR columns > 1"))
    with_grid = skewed_buckets.join(
        entries, ["bucket"], "left", salt="fingerprint"
    ).fillna(1, ["rows", "columns"])
    salt = F.pmod(
        F.xxhash64("fingerprint"),
        F.when(is_probe, F.col("rows")).otherwise(F.col("columns")),
    )
    replica_ids = F.sequence(
        F.lit(0), F.when(is_probe, F.col("columns")).otherwise(F.col("rows")) - 1
    )
    row, column = (
        F.when(side, salt).otherwise(F.col("other")) for side in (is_probe, ~is_probe)
    )
    return (
        with_grid.withColumn("other", F.explode(replica_ids))
        .select(
            "bucket",
            row.alias("row"),
            column.alias("column"),
            "fingerprint",
            "is_probe",
        )
        .repartition("bucket", "row", "column")
        .groupBy("bucket", "row", "column")
        .agg(
            F.collect_list(F.when(is_probe, F.col("fingerprint"))).alias("probes"),
            F.collect_list(F.when(~is_probe, F.col("fingerprint"))).alias("members"),
        )
        .where(F.array_max("probes") > F.array_min("members"))
        .select("probes", "members")
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges within each partition to shorten paths while preserving connected components."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[np.ndarray] = []
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(pairs.shape[1] for pairs in buffer) >= EDGES_PER_TASK:
                yield pa.RecordBatch.from_pydict(_to_edge_columns(buffer))
                buffer = []
        if buffer:
            yield pa.RecordBatch.from_pydict(_to_edge_columns(buffer))

    return edges.coalesce(edges.count() // EDGES_PER_TASK + 1).mapInArrow(
        contract_partition, _EDGE_SCHEMA
    )


def _iter_lists(lists: pa.Array) -> Iterator[np.ndarray]:
    values, offsets = unpack_lists(lists)
    return (values[start:end] for start, end in pairwise(offsets.tolist()))


def _to_edge_columns(edge_arrays: list[np.ndarray]) -> dict[str, np.ndarray]:
    nodes, roots = _build_star_forest(np.concatenate(edge_arrays, axis=1))
    return {"node": nodes, "root": roots}


def _build_star_forest(edges: np.ndarray) -> np.ndarray:
    """Return a (2, n) edge array linking each non-root node directly to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
