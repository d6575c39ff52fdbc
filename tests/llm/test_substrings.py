"""Test duplicate passage detection against a brute-force reference."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_random_text,
    with_conflicting_columns,
    words_of,
)
from tillbook.llm import later_holders, substrings
from tillbook.llm.compact_windows import (
    Tokens,
    build_compact_windows,
    group_windows_by_minhash,
)
from tillbook.llm.hashing import splitmix64
from tillbook.llm.passage_check import similar_stretches
from tillbook.llm.substrings import (
    Similarity,
    find_duplicate_passages,
    remove_duplicate_passages,
)


def jaccard(text_a, text_b):
    a, b = (
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in map(words_of, (text_a, text_b))
    )
    return len(a & b) / len(a | b)


def assert_sound_and_complete(texts, duplicates):
    """Assert that all matches are valid and cover every 50-word sequence repeated from an earlier document."""
    passages_by_id = defaultdict(list)
    for row in duplicates:
        target = texts[row.doc_id][row.start : row.end]
        source = texts[row.source_doc_id][row.source_start : row.source_end]
        assert (
            row.source_doc_id < row.doc_id
            and min(len(words_of(target)), len(words_of(source))) >= 50
        )
        assert (
            jaccard(target, source) == pytest.approx(row.similarity)
            and row.similarity >= 0.8
        )
        passages_by_id[row.doc_id].append(" ".join(words_of(target)))
    first_doc_by_hash = {}
    for doc_id in sorted(texts):
        words = words_of(texts[doc_id])
        for ngram in (" ".join(words[i : i + 50]) for i in range(len(words) - 49)):
            if first_doc_by_hash.setdefault(hash(ngram), doc_id) < doc_id:
                assert any(ngram in passage for passage in passages_by_id[doc_id])


def test_compact_windows_match_cartesian_subtrees_meeting_min_width():
    hashes = splitmix64(np.arange(400, dtype=np.uint64))
    offsets = [0, 0, 6, 13, 250, 400]

    def list_subtrees(left, right):
        if right - left < 7:
            return []
        root = left + hashes[left:right].argmin()
        return [
            *list_subtrees(left, root),
            (left, root, right),
            *list_subtrees(root + 1, right),
        ]

    expected = [
        node for bounds in zip(offsets, offsets[1:]) for node in list_subtrees(*bounds)
    ]
    assert list(zip(*build_compact_windows(hashes, np.array(offsets), 7))) == expected


def test_each_passage_belongs_to_one_group_identified_by_its_minhashes():
    tokens = Tokens.of(
        pa.array(
            [
                make_random_text(1, 300),
                "",
                "a b " * 200,
                make_random_text(1, 120),
                "too short",
            ]
        ),
        5,
    )
    signatures, first, last = group_windows_by_minhash(tokens, 20, [0, 1])
    starts = [
        start
        for begin, end in zip(tokens.offsets, tokens.offsets[1:])
        for start in range(begin, end - 19)
    ]
    assert [start for a, b in zip(first, last) for start in range(a, b + 1)] == starts
    minhashes = [
        tuple(
            splitmix64(tokens.hashes[start : start + 20], seed).min() for seed in (0, 1)
        )
        for start in starts
    ]
    pairs = set(zip(np.repeat(signatures, last - first + 1), minhashes))
    assert len(pairs) == len(set(signatures)) == len(set(minhashes))


def test_finds_duplicates_in_edge_case_long_and_repetitive_texts(spark):
    passage = make_random_text(1, 50)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"😀 é {passage} x",
        "𝒳\n" + passage.replace(" ", " \t"),
        make_random_text(1, 49),
        "la " * 900,
    ]
    texts += [
        "la " * 70,
        "la " * 30,
        f"{make_random_text(2, 40_000)} {passage}",
        f"{passage} {make_random_text(3, 60)} {passage}",
    ]
    duplicates = find_duplicate_passages(
        with_conflicting_columns(documents(spark, texts))
    ).collect()
    assert_sound_and_complete(dict(enumerate(texts)), duplicates)
    assert {row.doc_id - 2 * len(EDGE_CASE_TEXTS) for row in duplicates} == {1, 4, 6, 7}


def test_finds_near_duplicates_and_ignores_short_or_dissimilar_passages(spark):
    def replace_words(text, *positions):
        return " ".join(
            "changed" if i in positions else word for i, word in enumerate(text.split())
        )

    sources = [make_random_text(seed, 56) for seed in range(150)]
    variants = [replace_words(text, 28) for text in sources[:100]] + [
        replace_words(text, 12, 28, 44) for text in sources[100:125]
    ]
    variants += [make_random_text(seed, 45) for seed in range(125, 150)]
    texts = [
        f"{make_random_text(1000 + i, 30)} {text} {make_random_text(2000 + i, 30)}"
        for i, text in enumerate(sources + variants)
    ]
    duplicates = find_duplicate_passages(documents(spark, texts)).collect()
    assert_sound_and_complete(dict(enumerate(texts)), duplicates)
    actual = {(row.doc_id, row.source_doc_id) for row in duplicates}
    assert actual <= {(150 + i, i) for i in range(100)} and len(actual) >= 95


def test_match_spans_wide_gap_unless_both_parts_match_independently(spark):
    def splice_words(text, pos, delete_count, replacement):
        words = text.split()
        return " ".join([*words[:pos], replacement, *words[pos + delete_count :]])

    pairs = [
        (
            make_random_text(1, 90),
            splice_words(make_random_text(1, 90), 45, 0, make_random_text(11, 6)),
        ),
        (
            splice_words(make_random_text(2, 90), 45, 0, make_random_text(12, 6)),
            make_random_text(2, 90),
        ),
        (
            make_random_text(3, 100),
            splice_words(
                splice_words(make_random_text(3, 100), 47, 1, "changed"),
                52,
                1,
                "changed",
            ),
        ),
        (
            make_random_text(4, 400),
            splice_words(make_random_text(4, 400), 200, 0, make_random_text(14, 30)),
        ),
    ]
    texts = [text for pair in pairs for text in pair]
    duplicates = find_duplicate_passages(documents(spark, texts)).collect()
    assert_sound_and_complete(dict(enumerate(texts)), duplicates)
    actual = sorted((row.doc_id, row.similarity) for row in duplicates)
    assert actual == [(1, 82 / 96), (3, 82 / 96), (5, 86 / 106), (7, 1.0), (7, 1.0)]


def test_isolated_shared_shingle_does_not_split_passage_at_gap():
    target = np.array(
        [500, *range(600, 608), *range(41), *range(700, 710), *range(45, 86)]
    )
    source = np.array([500, *range(800, 808), *range(86)])
    matches = similar_stretches(
        target, source, np.flatnonzero(np.isin(target, source)), 46, 0.8
    )
    assert list(matches) == [(slice(9, 101), slice(9, 95), 82 / 96)]


def test_finds_exact_duplicate_despite_earlier_partial_match(spark):
    texts = []
    for seed in range(60):
        partial_copy = f"{make_random_text(seed, 40)} {make_random_text(99 + seed, 90)}"
        passage = make_random_text(seed, 50)
        texts += (
            [partial_copy, passage, passage]
            if seed % 3
            else [f"{partial_copy} {passage}", passage]
        )
    duplicates = find_duplicate_passages(
        documents(spark, texts), Similarity(bands=1, hashes_per_band=1)
    ).collect()
    assert_sound_and_complete(dict(enumerate(texts)), duplicates)


@pytest.mark.parametrize("holders_per_lot", [1024, 16])
def test_finds_near_duplicate_despite_dissimilar_first_candidate(
    spark, monkeypatch, holders_per_lot
):
    monkeypatch.setattr(later_holders, "HOLDERS_PER_LOT", holders_per_lot)
    words = make_random_text(1, 60).split()
    texts = [
        " ".join([*words[:20], f"a{i % 60}", *words[21:40], f"b{i}", *words[41:]])
        for i in range(120)
    ]
    duplicates = find_duplicate_passages(documents(spark, texts)).collect()
    assert_sound_and_complete(dict(enumerate(texts)), duplicates)
    similar_pairs = {
        (i, j)
        for i in range(120)
        for j in range(i)
        if jaccard(texts[i], texts[j]) >= 0.8
    }

    def compute_signatures(text):
        tokens = Tokens.of(pa.array([text]), 5)
        return {
            signature
            for seed in (0, 2, 4, 6)
            for signature in group_windows_by_minhash(tokens, 46, [seed, seed + 1])[0]
        }

    lsh_pairs = {
        (i, j)
        for i, j in similar_pairs
        if compute_signatures(texts[i]) & compute_signatures(texts[j])
    }
    assert {(row.doc_id, row.source_doc_id) for row in duplicates} == lsh_pairs and len(
        lsh_pairs
    ) >= 58


def test_frequent_passage_yields_one_row_per_duplicate_with_salting(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(substrings, "HOT_SAMPLE_RATE", 1.0)
    rng = random.Random(1)
    texts = [
        f"{make_random_text(i, rng.randrange(30))} {make_random_text(0, 70)} {make_random_text(500 + i, 9)}"
        for i in range(1, 201)
    ]
    duplicates = find_duplicate_passages(documents(spark, texts)).collect()
    assert_sound_and_complete(dict(enumerate(texts)), duplicates)
    assert sorted((row.doc_id, row.source_doc_id) for row in duplicates) == [
        (i, 0) for i in range(1, 200)
    ]


def test_copy_of_quoting_document_matches_both_quoting_and_quoted_documents(spark):
    quoting_text = (
        f"{make_random_text(2, 80)} {make_random_text(1, 60)} {make_random_text(3, 80)}"
    )
    duplicates = find_duplicate_passages(
        documents(spark, [make_random_text(1, 60), quoting_text, quoting_text])
    ).collect()
    assert sorted((row.doc_id, row.source_doc_id) for row in duplicates) == [
        (1, 0),
        (2, 0),
        (2, 1),
    ]


def test_string_ids_with_salting_yield_same_passages_as_numeric_ids(spark, monkeypatch):
    words = make_random_text(1, 60).split()
    texts = [
        " ".join([*words[:20], f"a{i % 20}", *words[21:40], f"b{i}", *words[41:]])
        for i in range(40)
    ]
    docs_df = documents(spark, texts, list(range(100, 140)))
    expected = sorted(
        (row.doc_id, row.source_doc_id, row.start, row.end)
        for row in find_duplicate_passages(docs_df).collect()
    )
    monkeypatch.setattr(substrings, "HOT_SAMPLE_RATE", 1.0)
    duplicates = find_duplicate_passages(
        docs_df.withColumn("doc_id", docs_df.doc_id.cast("string"))
    ).collect()
    actual = sorted(
        (int(row.doc_id), int(row.source_doc_id), row.start, row.end)
        for row in duplicates
    )
    assert expected and actual == expected


def test_deduplication_preserves_first_occurrences_and_all_rows(spark):
    passage = make_random_text(1, 60)
    rows = [
        (1, passage),
        (2, f"😀 {passage} end"),
        (2, f"😀 {passage} end"),
        (2, "other"),
        (3, None),
        (None, passage),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    duplicates_df = find_duplicate_passages(docs_df)
    deduplicated_df = remove_duplicate_passages(docs_df, duplicates_df)
    assert (
        collect_by_id(duplicates_df).keys() == {2}
        and deduplicated_df.columns == docs_df.columns
    )
    expected = [(1, passage), (2, "😀  end"), (2, "😀  end"), *rows[3:]]
    assert sorted(
        map(tuple, deduplicated_df.select("doc_id", "text").collect()), key=str
    ) == sorted(expected, key=str)
