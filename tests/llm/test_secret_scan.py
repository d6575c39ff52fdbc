"""Test secret scanning against a pure Python reference. All credentials here are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tillbook.llm.secret_scan import (
    BASE_KINDS,
    CHARACTER_CLASSES,
    find_secrets,
    mask_secrets,
    peak_entropy,
)

HEX = "9f8e7d6c5b4a39281706f5e4"
RANDOM_KEY = "q7Zp2XvB9mK4tR1wYc8LhN3sDf6GjA0e"
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"😀 token = \"{HEX}\" é PassWD:hunter22, api_key'  =  'a.b-c_d=, APIKEY=12345",
    "token=token = abcdefgh secret\t= abcdefgh ſecret=abcdefgh toKen=abcdefgh",
    f"AKIA{'Q' * 15} xAKIA{'7' * 30}abc AKIAAKIA{'B' * 12}",
    f"{HEX[:-1]} {HEX}g{HEX}{HEX} {HEX.upper()}",
    f"secret=AKIA{'1' * 24}.{HEX}",
    f"𝒳 password={HEX} " * 700,
    "password" + " " * 5000 + "x" * 100_000,
]


def expected_base_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        (f"(?ai){assignment_pattern}", 2, 6),
        ("AKIA[A-Z0-9]+", 0, 20),
        ("[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (BASE_KINDS[rule_index], start, end)
        for start, rule_index, end in sorted(matches)
    ]


def collect_secret_spans(spark, texts, **options):
    rows = collect_by_id(
        find_secrets(with_conflicting_columns(documents(spark, texts)), **options)
    )
    return [
        [(s["kind"], s["start"], s["end"]) for s in rows[doc_id]["secrets"]]
        for doc_id in range(len(texts))
    ]


def test_base_findings_match_reference_for_edge_case_long_and_duplicate_texts(spark):
    for spans, text in zip(
        collect_secret_spans(spark, TEXTS * 2), TEXTS * 2, strict=True
    ):
        assert [span for span in spans if span[0] in BASE_KINDS] == expected_base_spans(
            text
        )


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_incremental_entropy_matches_per_window_recomputation(spark, characters):
    rng = random.Random(2)
    window_size = characters.window
    alphabets = [characters.alphabet[:alphabet_size] for alphabet_size in (1, 2, 9, 64)]
    values = [
        "".join(rng.choices(alphabet, k=window_size + extra))
        for alphabet in alphabets
        for extra in (0, 1, 90)
    ]

    def compute_entropy(window):
        return -sum(
            n / window_size * math.log2(n / window_size)
            for n in Counter(window).values()
        )

    for row in (
        documents(spark, values)
        .withColumn("peak", peak_entropy(F.col("text"), characters))
        .collect()
    ):
        windows = [
            row.text[i : i + window_size]
            for i in range(len(row.text) - window_size + 1)
        ]
        assert row.peak == pytest.approx(max(map(compute_entropy, windows)), abs=1e-9)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ],
)
def test_detects_random_keys_without_credential_keyword(spark, alphabet):
    rng = random.Random(3)
    findings = collect_secret_spans(
        spark,
        [f"é see {''.join(rng.choices(alphabet, k=40))} here" for _ in range(200)],
    )
    assert sum((6, 46) in [span[1:] for span in spans] for spans in findings) >= 190


def test_sliding_window_detects_key_inside_low_entropy_string(spark):
    assert collect_secret_spans(spark, ["z" * 300 + RANDOM_KEY + "z" * 300]) == [
        [("entropy_base64", 0, 632)]
    ]


def test_allow_list_suppresses_only_entropy_findings(spark):
    benign_texts = [
        "thequickbrownfoxjumpsoverlazydogs",
        "QuickJsonFormatHTTPWidgetBuilder2",
        "docs/v2/Quick-Start/why_upgrade/2027",
        "sha256-" + RANDOM_KEY,
        RANDOM_KEY + "EXAMPLE",
        "3f2b8c1d-9e4a-4706-b5d0-7c1e2a9f8b34",
    ]
    assert collect_secret_spans(spark, [*benign_texts, "token=example"]) == [[]] * len(
        benign_texts
    ) + [[("assign", 0, 13)]]
    assert all(collect_secret_spans(spark, benign_texts[:5], allow_list=()))


def test_masking_replaces_each_credential_once_and_preserves_other_text(spark):
    expected_by_input = {
        None: None,
        "": "",
        "nothing to hide": "nothing to hide",
        HEX: "[SECRET]",
        f'😀 token = "{HEX}" and {RANDOM_KEY}.': '😀 token = "[SECRET]" and [SECRET].',
        f"secret=AKIA{'1' * 24}.{HEX}.x end": "secret=[SECRET] end",
        f"𝒳\npassword={HEX} " * 700: "𝒳\npassword=[SECRET] " * 700,
    }
    docs_df = with_conflicting_columns(documents(spark, expected_by_input))
    masked_df = mask_secrets(docs_df)
    rows = collect_by_id(masked_df)
    assert masked_df.columns == docs_df.columns
    assert [rows[doc_id]["text"] for doc_id in range(len(expected_by_input))] == list(
        expected_by_input.values()
    )
    assert find_secrets(masked_df).where(F.size("secrets") > 0).isEmpty()
