"""Test the hidden Markov model against brute-force path enumeration, and scores against reference token counts."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    documents,
    make_random_text,
    with_conflicting_columns,
    words_of,
)
from tillbook.llm.hmm import HiddenMarkovModel
from tillbook.llm.language_model import TrainingConfig, score_documents, train
from tillbook.llm.ragged import lengths_to_offsets

MODEL = HiddenMarkovModel.guess(np.ones(4), 3, seed=1).reestimated(
    np.random.default_rng(1).random(3 + 9 + 12)
)
SEQUENCES = [[2], [0, 1, 3, 3, 2], [1, 1], [3, 0, 0, 2, 1], [2, 0, 1]]


def flatten_sequences(sequences):
    return np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))


def enumerate_state_paths(sequence):
    for path in product(range(3), repeat=len(sequence)):
        transition_prob = math.prod(
            MODEL.transition[transition] for transition in pairwise(path)
        )
        yield path, MODEL.start[path[0]] * transition_prob * MODEL.emission[
            path, sequence
        ].prod()


def assert_base_scores(rows, texts, is_held_out):
    tokens_by_id = {
        doc_id: [*words_of(ascii_lower(text)), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_id.items()
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    assert rows.keys() == texts.keys()
    for doc_id, tokens in tokens_by_id.items():
        n_known = sum(token in counts for token in tokens)
        expected = {
            "held_out": is_held_out(doc_id),
            "n_tokens": len(tokens),
            "n_known": n_known,
            "train_tokens": total,
        }
        assert expected.items() <= rows[doc_id].items()
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        assert rows[doc_id]["base_score"] == pytest.approx(
            base_score, rel=1e-10, abs=1e-12
        )
        assert -math.inf < rows[doc_id]["score"] < 0


def test_forward_algorithm_matches_sum_over_all_paths():
    expected = [
        math.log10(sum(prob for _, prob in enumerate_state_paths(sequence)))
        for sequence in SEQUENCES
    ]
    assert MODEL.log10_likelihoods(*flatten_sequences(SEQUENCES)) == pytest.approx(
        expected
    )


def test_long_sequence_does_not_underflow():
    symbols = np.random.default_rng(2).integers(4, size=5000)
    log_alpha = np.log(MODEL.start * MODEL.emission[:, symbols[0]])
    for symbol in symbols[1:]:
        log_alpha = np.logaddexp.reduce(
            log_alpha[:, None] + np.log(MODEL.transition)
        ) + np.log(MODEL.emission[:, symbol])
    assert MODEL.log10_likelihoods(*flatten_sequences([symbols])) == pytest.approx(
        [np.logaddexp.reduce(log_alpha) / math.log(10)]
    )


def test_expected_counts_match_posterior_weighted_path_counts():
    start_counts = np.zeros(3)
    transition_counts = np.zeros((3, 3))
    emission_counts = np.zeros((3, 4))
    for sequence in SEQUENCES:
        likelihood = sum(prob for _, prob in enumerate_state_paths(sequence))
        for path, prob in enumerate_state_paths(sequence):
            start_counts[path[0]] += prob / likelihood
            for transition in pairwise(path):
                transition_counts[transition] += prob / likelihood
            np.add.at(emission_counts, (path, sequence), prob / likelihood)
    expected = np.concatenate(
        [start_counts, transition_counts.ravel(), emission_counts.ravel()]
    )
    assert MODEL.expected_counts(
        *flatten_sequences(SEQUENCES), run_length=5
    ) == pytest.approx(expected)
    runs = [
        sequence[i : i + 2]
        for sequence in SEQUENCES
        for i in range(0, len(sequence), 2)
    ]
    assert MODEL.expected_counts(*flatten_sequences(SEQUENCES), 2) == pytest.approx(
        MODEL.expected_counts(*flatten_sequences(runs), 5)
    )


def test_distributed_training_matches_local_training_and_increases_likelihood(spark):
    rng = np.random.default_rng(3)
    sequences = [rng.integers(3, size=20) + 3 * (i % 2) for i in range(60)]
    packed_df = spark.createDataFrame(
        [(sequence.astype("<u2").tobytes(),) for sequence in sequences],
        "symbols binary",
    )
    local_models = [HiddenMarkovModel.guess(np.ones(6), 2, seed=0)]
    for _ in range(3):
        local_models.append(
            local_models[-1].reestimated(
                local_models[-1].expected_counts(*flatten_sequences(sequences), 256)
            )
        )
    distributed_model = train(
        packed_df.repartition(4), np.ones(6), TrainingConfig(states=2, iterations=3)
    )
    assert distributed_model.emission == pytest.approx(local_models[-1].emission)
    assert distributed_model.transition == pytest.approx(local_models[-1].transition)
    assert (
        np.diff(
            [
                model.log10_likelihoods(*flatten_sequences(sequences)).sum()
                for model in local_models
            ]
        )
        > 0
    ).all()


def test_edge_case_scores_match_for_broadcast_and_joined_counts(spark, as_on_a_cluster):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        make_random_text(1, 20_000),
        make_random_text(1, 300),
        "hot " * 200,
        "HOT " * 200,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    held_out = F.col("doc_id") % 3 == 0
    broadcast, joined = (
        collect_by_id(
            score_documents(
                docs_df,
                held_out,
                TrainingConfig(iterations=1, own_symbols=0, frequent_tokens=limit),
            )
        )
        for limit in (10**5, 0)
    )
    for rows in (broadcast, joined):
        assert_base_scores(rows, dict(enumerate(texts)), lambda doc_id: doc_id % 3 == 0)
    assert [broadcast[doc_id]["score"] for doc_id in broadcast] == pytest.approx(
        [joined[doc_id]["score"] for doc_id in broadcast]
    )


def test_scores_documents_with_empty_training_set(spark):
    rows = collect_by_id(
        score_documents(
            documents(spark, EDGE_CASE_TEXTS), F.lit(True), TrainingConfig(iterations=1)
        )
    )
    assert_base_scores(rows, dict(enumerate(EDGE_CASE_TEXTS)), lambda doc_id: True)


def test_training_and_scoring_include_rows_with_null_or_duplicate_ids(spark):
    docs_df = documents(spark, ["a b", "a b", "c"], [1, 1, None])
    rows = score_documents(
        docs_df, F.col("doc_id") > 5, TrainingConfig(iterations=1)
    ).collect()
    assert sorted(row.n_known for row in rows) == [2, 3, 3]
    assert {(row.held_out, row.train_tokens) for row in rows} == {(False, 8)}
