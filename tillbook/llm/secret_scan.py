"""Find and mask credentials, in built-in expressions and without a shuffle.

Three base patterns find the credentials of known shape. Keys of any other shape give themselves away by their
randomness: a window slides over each candidate string, and the string is a secret if the Shannon entropy of some
window reaches the threshold of its character class and the allow-list does not know it.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.once import evaluate_once
from tillbook.llm.columns import sanitize_text
from tillbook.llm.spans import flat_map, find_all_matches, replace_spans
from tillbook.operators.shaping import with_column_evaluated_once

# The base patterns: a value assigned to a telling name, a cloud access key id, and a long hexadecimal string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
KEY_PATTERNS = {"access": "AKIA[A-Z0-9]{16,}", "hex": "[0-9a-f]{24,}"}
BASE_KINDS = ("assign", *KEY_PATTERNS)
_MIN_KEY_CHARS = 20
_ALPHANUMERIC = string.ascii_letters + string.digits

MASK = "[SECRET]"
# What looks random but is harmless. Each pattern must match a whole candidate.
ALLOW_LIST = (
    r"[a-z+/_-]+|[A-Z+/_-]+|[0-9+/_-]+",  # words, constants, numbers
    r"(?:[A-Z]{0,5}+[a-z]{2,}+|[A-Z]++(?![a-z0-9])|v?[0-9]++|[/_-])++",  # identifiers and paths made of words
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
    r"sha(?:256|384|512)-.*",  # integrity checksums
    r"(?i).*(?:example|placeholder|abcdefghij|0123456789).*",  # samples and alphabets
)


@dataclass(frozen=True)
class CharacterClass:
    """Strings over ``alphabet`` are of this ``kind`` if ``window`` characters in a row have ``min_bits`` of entropy."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


# The thresholds lie a little under what random strings reach in a window of this size.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=32, min_bits=3.1),
    CharacterClass(
        "entropy_base32", string.ascii_uppercase + "234567", window=24, min_bits=3.6
    ),
    CharacterClass("entropy_base64", _ALPHANUMERIC + "+/_-", window=24, min_bits=4.05),
)


def find_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start`` and ``end``, and the ``value_start`` of the credential in it.

    Positions count code points from 0, and the end is exclusive. An assignment starts at its name. Findings are in
    order of start, then of kind, and those of different kinds may overlap. The allow-list never removes a base finding.
    A null or empty text has none. Each row is scanned whole and on its own, repeated rows too.
    """
    return with_column_evaluated_once(
        docs, "secrets", _get_secrets_expr(text, tuple(classes), tuple(allow_list))
    )


def mask_secrets(
    docs: DataFrame,
    *,
    text: str = "text",
    mask: str = MASK,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Replace each credential that ``find_secrets`` finds by ``mask``. Other texts stay as they are, null ones too."""

    def value_span(secret: Column) -> Column:
        return F.struct(
            secret["value_start"].alias("start"), secret["end"].alias("end")
        )

    values = F.transform(
        _get_secrets_expr(text, tuple(classes), tuple(allow_list)), value_span
    )
    masked = evaluate_once(
        values,
        lambda spans: F.when(
            F.size(spans) > 0, replace_spans(sanitize_text(text), spans, mask)
        ),
    )
    return with_column_evaluated_once(docs, text, F.coalesce(masked, F.col(text)))


def peak_entropy(value: Column, characters: CharacterClass) -> Column:
    """The highest entropy, in bits per character, of any window of a string that fills at least one.

    A window's entropy is ``log2(window) - weight / window``, where the weight is the sum of ``n * log2(n)`` over the
    counts of its characters. A step changes two counts, and so only two terms of the weight.
    """
    window = characters.window
    terms = [n * math.log2(max(n, 1)) for n in range(window + 2)]
    growth = F.lit([after - before for before, after in zip(terms, terms[1:])])

    def lowest_weight(symbols: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            counts, entering = state["counts"], symbols[at]
            leaving = F.when(at >= window, symbols[at - window]).otherwise(-1)
            gained = growth[counts[entering] - (entering == leaving).cast("int")]
            weight = (
                state["weight"]
                + gained
                - F.when(at >= window, growth[counts[leaving] - 1]).otherwise(0.0)
            )
            moved = F.when(at >= window, _add_at(counts, leaving, -1)).otherwise(counts)
            return F.struct(
                evaluate_once(moved, lambda rest: _add_at(rest, entering, 1)).alias(
                    "counts"
                ),
                weight.alias("weight"),
                F.when(at < window, weight)
                .otherwise(F.least(weight, state["lowest"]))
                .alias("lowest"),
            )

        no_counts = F.array_repeat(F.lit(0), len(characters.alphabet))
        empty = F.struct(
            no_counts.alias("counts"),
            F.lit(0.0).alias("weight"),
            F.lit(0.0).alias("lowest"),
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(symbols) - 1), empty, step)[
            "lowest"
        ]

    numbered = F.transform(
        F.split(value, ""),
        lambda char: F.position(char, F.lit(characters.alphabet)) - 1,
    )
    return math.log2(window) - evaluate_once(numbered, lowest_weight) / window


def _add_at(counts: Column, at: Column, change: int) -> Column:
    return F.concat(
        F.slice(counts, 1, at),
        F.array(counts[at] + change),
        F.slice(counts, at + 2, F.size(counts)),
    )


@cache
def _get_secrets_expr(
    text: str, classes: tuple[CharacterClass, ...], allow_list: tuple[str, ...]
) -> Column:
    """The findings in a column. Building the expression takes longer than scanning a small table does."""
    return evaluate_once(
        sanitize_text(text), lambda own: _build_secrets_expr(own, classes, allow_list)
    )


def _build_secrets_expr(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    kinds = [*BASE_KINDS, *(characters.kind for characters in classes)]
    allowed = "|".join(rf"\A(?:{pattern})\z" for pattern in allow_list) or "(?!)"

    def finding(kind: str, start: Column, match: Column, value: Column) -> Column:
        end = start + F.length(match)
        fields = {
            "start": start,
            "rank": F.lit(kinds.index(kind)),
            "kind": F.lit(kind),
            "end": end,
        }
        return F.struct(
            *(v.alias(k) for k, v in fields.items()),
            (end - F.length(value)).alias("value_start"),
        )

    def assignment(match: Column) -> Column:
        return finding(
            "assign",
            match["start"],
            match["value"],
            F.regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2),
        )

    def keys_in(candidate: Column) -> Column:
        def findings(kind: str, matches: Column) -> Column:
            origin = candidate["start"]
            return F.transform(
                matches,
                lambda key: finding(
                    kind, origin + key["start"], key["value"], key["value"]
                ),
            )

        def random_runs(characters: CharacterClass) -> Column:
            runs = find_all_matches(
                candidate["value"],
                _build_run_pattern(characters.alphabet, characters.window),
            )
            unknown = F.filter(runs, lambda run: ~run["value"].rlike(allowed))
            return F.filter(
                unknown,
                lambda run: peak_entropy(run["value"], characters)
                >= characters.min_bits,
            )

        shaped = [
            findings(kind, find_all_matches(candidate["value"], shape))
            for kind, shape in KEY_PATTERNS.items()
        ]
        random = [
            findings(characters.kind, random_runs(characters)) for characters in classes
        ]
        unless_allowed = F.when(candidate["value"].rlike(allowed), F.array()).otherwise(
            F.concat(F.array(), *random)
        )
        return F.concat(*shaped, unless_allowed)

    # Keys of every kind lie within these few long runs, so the whole text is searched only twice.
    key_characters = _ALPHANUMERIC + "".join(
        characters.alphabet for characters in classes
    )
    shortest = min([_MIN_KEY_CHARS, *(characters.window for characters in classes)])
    keys = flat_map(
        find_all_matches(text, _build_run_pattern(key_characters, shortest)), keys_in
    )
    assignments = F.filter(
        F.transform(find_all_matches(text, ASSIGNMENT_PATTERN), assignment),
        lambda found: found["end"] - found["value_start"] >= MIN_ASSIGNED_CHARS,
    )
    return F.transform(
        F.sort_array(F.concat(assignments, keys)),
        lambda found: found.dropFields("rank"),
    )


def _build_run_pattern(alphabet: str, at_least: int) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{at_least},}}"
