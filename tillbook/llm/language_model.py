"""Score texts with a hidden Markov language model trained on the corpus.

Texts are tokenized into ASCII-lowercased words plus an end-of-sequence (EOS) token. The states emit *symbols*: each
common token has a dedicated symbol, and the rest share one per suffix bucket, with smoothed probabilities within it.
Tokens are identified by 64-bit hashes. There is no frequency cutoff: the counts of frequent tokens are sent to every
task, and the rest are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import sanitize_text, with_arrow_columns
from tillbook.llm.hmm import HiddenMarkovModel
from tillbook.llm.passes import map_slices, materialize_with_shuffle_cleanup, sum_slices
from tillbook.llm.ragged import (
    count_true,
    factorize,
    lengths_to_offsets,
    pack_bytes,
    pack_lists,
    unpack_bytes,
)
from tillbook.llm.words import hash_texts, split_words
from tillbook.operators.lookups import SaltPlan

# The low bits of a token's hash depend only on its last bytes and identify its suffix bucket.
_SUFFIX_BUCKETS = 256
_SUFFIX_BYTES = 3
_SYMBOL_TYPE = np.dtype("<u2")
_ENCODED_SCHEMA = "symbols binary, rare array<long>, n_tokens long, n_frequent long, base_score double, within_symbols double"


@dataclass(frozen=True)
class TrainingConfig:
    """The top ``own_symbols`` tokens get dedicated symbols; the top ``frequent_tokens`` counts go to every task."""

    states: int = 8
    iterations: int = 5
    own_symbols: int = 2**14
    frequent_tokens: int = 2**18
    run_length: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0
            <= self.own_symbols
            <= min(self.frequent_tokens, np.iinfo(_SYMBOL_TYPE).max - _SUFFIX_BUCKETS)
        ):
            raise ValueError(
                "own_symbols must not exceed frequent_tokens, and must fit 16 bits beside the endings"
            )


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def score_documents(
    docs: DataFrame,
    held_out: Column,
    config: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    *,
    text: str = "text",
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every text in full.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and two
    log10 probabilities: ``score`` under the HMM, and ``base_score`` under an add-one smoothed unigram model.

    A null or empty text contains only the EOS token. Duplicate rows are each trained on and scored, and ids may be null
    or duplicated. Without training data, all symbols are equally likely and ``base_score`` is 0. Ties in token
    frequency are broken by hash.
    """
    rows = docs.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        sanitize_text(text).alias("text"),
    )
    counts = materialize_with_shuffle_cleanup(
        _count_tokens(rows.where("NOT held_out").select("text"))
    )
    vocabulary = _Vocabulary(counts, config)
    encoded = with_arrow_columns(
        rows, vocabulary.encode, _ENCODED_SCHEMA, F.col("text")
    ).drop("text")
    encoded = materialize_with_shuffle_cleanup(
        encoded.withColumn("row", F.monotonically_increasing_id())
    )
    model = train(
        encoded.where("NOT held_out").select("symbols"),
        vocabulary.symbol_counts,
        config,
    )

    def score_sequences(sequences: pa.Array) -> dict[str, np.ndarray]:
        return {"symbol_score": model.log10_likelihoods(*_unpack_symbols(sequences))}

    scored = with_arrow_columns(
        encoded.drop("rare"), score_sequences, "symbol_score double", F.col("symbols")
    )
    joined = scored.drop("symbols").join(
        _score_rare_tokens(encoded, counts), "row", "left"
    )
    rare_gain = F.coalesce("rare_gain", F.lit(0.0))
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + rare_gain).alias("base_score"),
        (F.col("symbol_score") + F.col("within_symbols") + rare_gain).alias("score"),
    )


def train(
    sequences: DataFrame, symbol_counts: np.ndarray, config: TrainingConfig
) -> HiddenMarkovModel:
    """Run Baum-Welch on a materialized column of packed 16-bit symbols, with one full scan per iteration."""

    def run_e_step(current_model: HiddenMarkovModel, packed: pa.Array) -> np.ndarray:
        return current_model.expected_counts(
            *_unpack_symbols(packed), config.run_length
        )

    model = HiddenMarkovModel.guess(symbol_counts, config.states, config.seed)
    for _ in range(config.iterations):
        model = model.reestimated(
            sum_slices(sequences, partial(run_e_step, model), model.size)
        )
    return model


class _Vocabulary:
    """Counts and symbols of the frequent tokens, plus aggregate counts over all tokens."""

    def __init__(self, counts: DataFrame, config: TrainingConfig):
        occurrences, n_distinct = np.zeros((2, _SUFFIX_BUCKETS), np.int64)
        for bucket, *totals in (
            counts.groupBy(F.pmod("token", _SUFFIX_BUCKETS))
            .agg(F.sum("count"), F.count("*"))
            .collect()
        ):
            occurrences[bucket], n_distinct[bucket] = totals
        self.train_tokens = int(occurrences.sum())
        self._log_total = np.log10(self.train_tokens + n_distinct.sum() + 1)

        tokens, frequencies = _get_top_tokens(counts, config.frequent_tokens)
        dedicated = slice(config.own_symbols)
        np.subtract.at(
            occurrences, tokens[dedicated] % _SUFFIX_BUCKETS, frequencies[dedicated]
        )
        np.subtract.at(n_distinct, tokens[dedicated] % _SUFFIX_BUCKETS, 1)
        self._log_ending_totals = np.log10(occurrences + n_distinct + 1)
        self.symbol_counts = np.concatenate([occurrences, frequencies[dedicated]])
        symbols = tokens % _SUFFIX_BUCKETS
        symbols[dedicated] = np.arange(_SUFFIX_BUCKETS, len(self.symbol_counts))
        order = np.argsort(tokens)
        # Append a zero-count sentinel so that searchsorted always returns a valid index.
        self._tokens = np.append(tokens[order], np.iinfo(np.int64).max)
        self._times = np.append(frequencies[order], 0)
        self._symbols = np.append(symbols[order], 0)

    def encode(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Return each text's symbols and partial scores, treating out-of-vocabulary (``rare``) tokens as unseen."""
        codes, tokens, offsets = _tokenize(texts)
        indices = np.searchsorted(self._tokens, tokens)
        frequencies = np.where(self._tokens[indices] == tokens, self._times[indices], 0)
        symbols = np.where(
            frequencies > 0, self._symbols[indices], tokens % _SUFFIX_BUCKETS
        ).astype(_SYMBOL_TYPE)
        log_counts = np.log10(frequencies + 1)
        suffix_log_probs = np.where(
            symbols < _SUFFIX_BUCKETS,
            log_counts - self._log_ending_totals[tokens % _SUFFIX_BUCKETS],
            0,
        )
        is_rare = (frequencies == 0)[codes]
        n_rare = count_true(is_rare, offsets)
        return {
            "symbols": pack_bytes(symbols[codes], offsets),
            "rare": pack_lists(tokens[codes[is_rare]], lengths_to_offsets(n_rare)),
            "n_tokens": np.diff(offsets),
            "n_frequent": np.diff(offsets) - n_rare,
            "base_score": np.add.reduceat(
                (log_counts - self._log_total)[codes], offsets[:-1]
            ),
            "within_symbols": np.add.reduceat(suffix_log_probs[codes], offsets[:-1]),
        }


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_slice(values: pa.Array) -> Iterator[dict[str, np.ndarray]]:
        codes, tokens, _ = _tokenize(values)
        yield {"token": tokens, "count": np.bincount(codes)}

    return (
        map_slices(texts, count_slice, "token long, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


def _get_top_tokens(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``limit`` of the most frequent tokens and their counts, in descending order of count.

    A power-of-two histogram of the counts gives a lower bound, so that only qualifying tokens are sorted.
    """
    histogram = counts.groupBy(F.length(F.bin("count")).alias("bits")).count().collect()
    min_count, n_candidates = 0, 0
    for bits, n_tokens in sorted(histogram, reverse=True):
        min_count = 2 ** (bits - 1)
        n_candidates = n_candidates + n_tokens
        if n_candidates >= limit:
            break
    top = (
        counts.where(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "token")
        .limit(limit)
        .toArrow()
    )
    return top["token"].to_numpy(), top["count"].to_numpy()


def _score_rare_tokens(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    """For each ``row``, count the rare tokens seen in training and compute their contribution to its scores."""
    rare_tokens = encoded.select("row", F.explode("rare").alias("token"))
    known_tokens = SaltPlan.of(rare_tokens.select("token")).join(
        rare_tokens, counts, salt="row"
    )
    return known_tokens.groupBy("row").agg(
        F.count("*").alias("n_rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_gain"),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the dictionary code of each token, the hash for each code, and the token offsets of each text."""
    words = split_words(pc.ascii_lower(texts))
    codes, unique_words = factorize(words.values)
    # The EOS token is a newline, which can never be a word.
    token_strings = pa.concat_arrays([unique_words, pa.array(["\n"])])
    suffix_codes, suffixes = factorize(
        pc.binary_slice(token_strings.cast(pa.binary()), -_SUFFIX_BYTES, 2**31 - 1)
    )
    hashes = (
        hash_texts(token_strings) // _SUFFIX_BUCKETS * _SUFFIX_BUCKETS
        + hash_texts(suffixes)[suffix_codes] % _SUFFIX_BUCKETS
    )
    codes_with_eos = np.insert(codes, words.offsets[1:], len(unique_words))
    return (
        codes_with_eos,
        hashes.view(np.int64),
        words.offsets + np.arange(len(words.offsets)),
    )


def _unpack_symbols(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack_bytes(packed)
    return data.view(_SYMBOL_TYPE), offsets // _SYMBOL_TYPE.itemsize
