"""Per-text word, symbol and repetition counts, and dominant script detection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.ragged import (
    count_true,
    factorize,
    offsets_to_segment_ids,
    segment_sum,
    unpack_bytes,
    unpack_code_points,
)
from tillbook.llm.words import Words

SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string"
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
OTHER_SCRIPT = "other"
# Inclusive code point ranges of each script's main Unicode letter blocks.
SCRIPT_BLOCKS = {
    OTHER_SCRIPT: [
        (0x0530, 0x058F),
        (0x0700, 0x08FF),
        (0x0980, 0x0DFF),
        (0x0E80, 0x10FF),
        (0x1200, 0x1CFF),
    ],
    "latin": [(0x0041, 0x005A), (0x0061, 0x007A), (0x00C0, 0x024F), (0x1E00, 0x1EFF)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF)],
    "devanagari": [(0x0900, 0x097F)],
    "thai": [(0x0E00, 0x0E7F)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "han_kana": [(0x3040, 0x30FF), (0x3400, 0x9FFF)],
}
_MAX_BMP_CODE_POINT = 0xFFFF


def compute_text_statistics(
    texts: pa.Array, words: Words, word_ids: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Compute the ``SCHEMA`` columns. ``word_ids`` holds one ID per word, shared only by identical words."""
    data, byte_offsets = unpack_bytes(texts)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": segment_sum(
            pc.utf8_length(words.values).to_numpy(), words.offsets
        ),
        "n_symbols": count_true(
            np.isin(np.arange(256), list(SYMBOLS))[data], byte_offsets
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(word_ids, words.offsets),
        "script": _detect_dominant_scripts(texts),
    }


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    text_ids = lines.value_parent_indices().filter(has_word).to_numpy()
    line_ids, unique_lines = factorize(lines.flatten().filter(has_word))
    _, first_indices = np.unique(
        text_ids * len(unique_lines) + line_ids, return_index=True
    )
    return np.bincount(np.delete(text_ids, first_indices), minlength=len(texts))


def _count_repeated_words(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram of length ``REPEAT_WINDOW``."""
    text_ids = offsets_to_segment_ids(offsets)
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + REPEAT_WINDOW <= offsets[text_ids + 1]
    )
    # Group n-grams by prefix, extending it one word at a time and pruning those that become unique.
    prefix_ids = text_ids[starts]
    for position in range(REPEAT_WINDOW):
        prefix_ids, _ = factorize(
            prefix_ids * len(word_ids) + word_ids[starts + position]
        )
        repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[repeated]
        prefix_ids = prefix_ids[repeated]
    covered = np.zeros(len(word_ids), bool)
    covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return count_true(covered, offsets)


def _detect_dominant_scripts(texts: pa.Array) -> pa.Array:
    """Return the script with the most letters in each text, breaking ties by ``SCRIPT_BLOCKS`` order."""
    non_letter_id = len(SCRIPT_BLOCKS)
    script_lookup = np.full(_MAX_BMP_CODE_POINT + 1, non_letter_id, np.uint8)
    for script_id, blocks in enumerate(SCRIPT_BLOCKS.values()):
        for first, last in blocks:
            script_lookup[first : last + 1] = script_id
    code_points, offsets = unpack_code_points(texts)
    scripts_by_text = np.split(
        script_lookup.take(code_points, mode="clip"), offsets[1:-1]
    )
    dominant_ids = [
        np.bincount(ids, minlength=non_letter_id)[:non_letter_id].argmax()
        for ids in scripts_by_text
    ]
    return pa.array(list(SCRIPT_BLOCKS)).take(dominant_ids)
