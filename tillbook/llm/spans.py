"""Where a pattern matches in a text, and the replacing of spans, in built-in expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.once import evaluate_once

# Appending to an array copies it, so long arrays are scanned in blocks.
_SCAN_BLOCK = 256
# Finding a code point takes a walk from the start of its string, so long texts are cut into pages first.
_PAGE_CHARS = 4096


def flat_map(values: Column, expand: Callable[[Column], Column]) -> Column:
    """The arrays that ``expand`` gives for the values, joined."""
    return F.flatten(F.transform(values, expand))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running results of an associative operation on integers, for which 0 must be neutral."""

    def scan(items: Column) -> Column:
        """0, followed by the result after each item."""
        return F.aggregate(
            items,
            F.array(F.lit(0)),
            lambda done, item: F.array_append(
                done, combine(F.element_at(done, -1), item)
            ),
        )

    def scan_blocks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_SCAN_BLOCK)
        )
        return F.transform(
            starts, lambda start: scan(F.slice(items, start, _SCAN_BLOCK))
        )

    def carry(block: Column, before: Column) -> Column:
        return F.transform(
            F.slice(block, 2, _SCAN_BLOCK), lambda item: combine(before, item)
        )

    def chain_blocks(blocks: Column) -> Column:
        carried = scan(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return evaluate_once(
            carried,
            lambda before: F.flatten(
                F.transform(blocks, lambda block, at: carry(block, before[at]))
            ),
        )

    return evaluate_once(evaluate_once(values, scan_blocks), chain_blocks)


def find_all_matches(text: Column, pattern: str) -> Column:
    """The leftmost matches that don't overlap, each as its ``value`` and its ``start`` in code points from 0.

    The pattern must not match the empty text.
    """

    def located(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        steps = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        ends = F.when(
            F.size(values) > 0, prefix_scan(steps, lambda a, b: a + b)
        ).otherwise(F.array())
        return F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(
                value.alias("value"), (end - F.length(value)).alias("start")
            ),
        )

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """``text`` with ``replacement`` once for each stretch that the spans (``start``, ``end``) cover together."""

    def between(pages: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / _PAGE_CHARS)
        last = F.floor(end / _PAGE_CHARS)
        nearby = F.concat_ws("", F.slice(pages, first + 1, last - first + 1))
        return F.substring(nearby, start % _PAGE_CHARS + 1, end - start)

    def gaps(ordered: Column) -> Column:
        starts = F.array_prepend(prefix_scan(ordered["end"], F.greatest), 0)
        ends = F.array_append(ordered["start"], F.length(text))
        pairs = F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )
        return F.filter(
            pairs,
            lambda gap, at: (gap["start"] < gap["end"])
            | (at == 0)
            | (at == F.size(ordered)),
        )

    def remainder(pages: Column) -> Column:
        return F.transform(
            evaluate_once(F.sort_array(spans), gaps),
            lambda gap: between(pages, gap["start"], gap["end"]),
        )

    pages = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return F.when(
        F.size(spans) > 0, F.concat_ws(replacement, evaluate_once(pages, remainder))
    ).otherwise(text)
