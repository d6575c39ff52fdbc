"""Test the near-duplicate search within a tile against brute-force pairwise verification."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tillbook.llm import later_holders, shared_runs, shingle_index, substrings
from tillbook.llm.compact_windows import Tokens
from tillbook.llm.passage_check import similar_stretches
from tillbook.llm.substrings import Similarity
from tillbook.operators.lookups import SALT


def make_near_duplicates(count, num_edits, period=130, move_blocks=False):
    """Generate randomly edited copies of one synthetic text."""
    rng, texts = random.Random(count), []
    for _ in range(count):
        words = [f"w{pos % period}" for pos in range(130)]
        for _ in range(num_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.choice([0, 1, 1, 2])] = [
                f"x{rng.randrange(4)}"
            ] * rng.choice([0, 1, 1, 2])
        if move_blocks and rng.random() < 0.4:
            pos = rng.randrange(100)
            words = (
                words[:pos] + words[pos + rng.choice([0, 12]) :] + words[pos : pos + 12]
            )
        texts.append(" ".join(words))
    return texts


def search(texts, unmatched_positions, similarity):
    members = [
        {"doc_id": doc_id, "start": 0, "text_hash": 0, "text": text, "open": positions}
        for doc_id, (text, positions) in enumerate(zip(texts, unmatched_positions))
    ]
    [matches] = later_holders._search(similarity, pa.array([members]))
    columns = ["doc_id", "start", "end", "source_doc_id", "similarity"]
    return sorted(
        tuple(row.values()) for row in pa.table(matches).select(columns).to_pylist()
    )


def verify_all_pairs(texts, unmatched_positions, similarity):
    tokens = [Tokens.of(pa.array([text]), similarity.shingle_words) for text in texts]
    matches = []
    for doc_id, target in enumerate(tokens):
        is_unmatched = np.isin(
            np.arange(len(target.hashes)), unmatched_positions[doc_id]
        )
        for source_id, source in enumerate(tokens[:doc_id]):
            pair_args = (
                target.hashes,
                source.hashes,
                np.flatnonzero(np.isin(target.hashes, source.hashes)),
            )
            if not is_unmatched[pair_args[2]].any():
                continue
            for span, _, score in similar_stretches(
                *pair_args, similarity.width, similarity.threshold, is_unmatched
            ):
                is_unmatched[span] = False
                matches.append(
                    (
                        doc_id,
                        target.starts[span.start],
                        target.ends[span.stop - 1],
                        source_id,
                        score,
                    )
                )
    return sorted(matches)


@pytest.mark.parametrize(
    "similarity", [Similarity(), Similarity(30, 3, 0.9), Similarity(40, 1, 0.95)]
)
@pytest.mark.parametrize(
    ("edits", "period", "moves"), [(6, 130, False), (4, 130, True), (4, 30, False)]
)
def test_candidate_pruning_preserves_all_matches(
    monkeypatch, similarity, edits, period, moves
):
    monkeypatch.setattr(shingle_index, "RUNS_PER_STEP", 500)
    texts = make_near_duplicates(50, edits, period, moves)
    texts += texts[:5]
    unmatched_positions = [
        list(range(i, i + 40)) if i % 4 else [] for i in range(len(texts))
    ]
    expected = verify_all_pairs(texts, unmatched_positions, similarity)
    assert expected and search(texts, unmatched_positions, similarity) == expected


def test_near_duplicates_close_to_threshold_avoid_all_pairs_verification(monkeypatch):
    calls = []

    def count_calls(*args):
        calls.append(1)
        return similar_stretches(*args)

    monkeypatch.setattr(later_holders, "similar_stretches", count_calls)
    texts = make_near_duplicates(300, 6)
    assert search(texts, [list(range(40, 80))] * len(texts), Similarity())
    assert len(calls) < 3 * len(texts)


def test_prunes_most_near_duplicate_pairs_before_enumerating_run_sequences(monkeypatch):
    pair_counts = []
    original_verdicts = shared_runs._verdicts

    def count_pairs(runs, is_pair_end, *args):
        pair_counts.append(is_pair_end.sum())
        return original_verdicts(runs, is_pair_end, *args)

    monkeypatch.setattr(shared_runs, "_verdicts", count_pairs)
    texts = make_near_duplicates(80, 6)
    unmatched_positions = [list(range(40, 80))] * len(texts)
    assert search(texts, unmatched_positions, Similarity()) == verify_all_pairs(
        texts, unmatched_positions, Similarity()
    )
    assert 0 < sum(pair_counts) < len(texts) ** 2 / 8


@pytest.mark.parametrize("rows_per_batch", [1, 2, 4, 100])
def test_finds_first_window_per_signature_across_batches(rows_per_batch):
    rows = [
        (-8, 0, 5, 1),
        (16, 0, 9, 1),
        (16, 0, 3, 7),
        (16, 0, 3, 2),
        (32, 1, 4, 1),
        (32, 2, 8, 1),
        (64, 0, 1, 1),
    ]
    windows = pa.table(dict(zip(["signature", SALT, "doc_id", "span"], zip(*rows))))
    actual = pa.Table.from_batches(
        substrings._with_first_occurrences(iter(windows.to_batches(rows_per_batch)))
    )
    expected = [(*row, 3, 2) for row in rows[1:4]] + [
        (*row, *row[2:]) for row in rows[4:6]
    ]
    assert sorted(tuple(row.values()) for row in actual.to_pylist()) == sorted(expected)
