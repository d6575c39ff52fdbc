"""Find and remove documents that contain exact or near-exact matches of benchmark text.

The benchmark is indexed in blocks of bounded size (see ``tillbook.llm.qgram_index``), and all documents are searched
against each block. A benchmark that fits in one block requires one scan and no shuffle.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import sanitize_text, with_arrow_columns
from tillbook.llm.qgram_index import MatchConfig, QGramIndex
from tillbook.llm.ragged import pack_lists
from tillbook.operators.lookups import LookupTable
from tillbook.operators.ordered import RunningSum, over_groups
from tillbook.storage import materialize

BLOCK_CHARS = 500_000
DEFAULT_MATCH_CONFIG = MatchConfig()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = DEFAULT_MATCH_CONFIG,
    *,
    text: str = "text",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a ``leaks`` column of the ``benchmark`` (``item_id``, ``text``) passages found in each text, sorted by item.

    Each leak has the ``item_id``, the ``passage`` index within the item, and the ``start``, ``end`` and ``edits`` of
    the best match (leftmost on ties). Offsets are zero-based code points. If a text quotes an item without containing
    a complete passage, the best span starting in each passage is reported. Null and empty texts on either side never
    match. Duplicate items count once, and items with a null id are included. Each row is searched in full,
    independently of other rows.
    """
    *earlier_blocks, last_block = _split_into_blocks(benchmark, block_chars)
    searched = _search(docs, last_block, config, text)
    if not earlier_blocks:
        return searched

    digest = F.sha2(sanitize_text(text), 256).alias("digest")
    matches = [
        _search(docs, block, config, text).where(F.size("leaks") > 0)
        for block in earlier_blocks
    ]
    block_leaks = reduce(
        DataFrame.union,
        [materialize(df.select(digest, "leaks").distinct()) for df in matches],
    )
    leak_lookup = LookupTable(
        block_leaks.groupBy("digest").agg(
            F.flatten(F.collect_list("leaks")).alias("earlier")
        )
    )
    rows = searched.select(F.struct("*").alias("row"), digest).withColumn(
        "lot", F.hash(F.col("row").cast("string"))
    )
    joined = leak_lookup.join(
        rows, ["digest"], "left", salt="lot", like=docs.select(digest)
    )
    leaks = F.sort_array(F.concat("row.leaks", F.coalesce("earlier", F.array())))
    return joined.select(F.col("row").withField("leaks", leaks).alias("row")).select(
        "row.*"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = DEFAULT_MATCH_CONFIG,
    *,
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_leaks`` reports no leaks, unchanged."""
    rows = docs.select(F.struct("*").alias("row"))
    return (
        find_leaks(rows, benchmark, config, text=f"row.{text}")
        .where(F.size("leaks") == 0)
        .select("row.*")
    )


def _split_into_blocks(benchmark: DataFrame, block_chars: int) -> list[DataFrame]:
    """Split the benchmark into blocks that exceed ``block_chars`` by less than the size of their last item."""
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).withColumn(
        "size", F.length("text") + 1
    )
    total_chars = items.agg(F.sum("size")).first()[0] or 0
    if total_chars <= block_chars:
        return [items]
    distinct_items = items.distinct().withColumn("digest", F.sha2("text", 256))
    with_offsets = materialize(
        over_groups(distinct_items, [], ["item_id", "digest"], end=RunningSum("size"))
    )
    block_id = F.floor((F.col("end") - F.col("size")) / block_chars)
    return [
        with_offsets.where(block_id == i)
        for (i,) in with_offsets.select(block_id).distinct().collect()
    ]


def _search(
    docs: DataFrame, block: DataFrame, config: MatchConfig, text: str
) -> DataFrame:
    items = block.select("item_id", "text").toArrow()
    item_ids = items["item_id"].combine_chunks()
    index = QGramIndex(items["text"].combine_chunks(), config)

    def search_batch(texts: pa.Array) -> dict[str, pa.Array]:
        matches, offsets = index.search(texts)
        leaks = pa.RecordBatch.from_pydict(
            {"item_id": item_ids.take(matches.pop("item")), **matches}
        )
        return {"leaks": pack_lists(leaks.to_struct_array(), offsets)}

    id_type = block.schema["item_id"].dataType.simpleString()
    schema = f"leaks array<struct<item_id {id_type}, passage long, start long, end long, edits long>>"
    searched = with_arrow_columns(docs, search_batch, schema, sanitize_text(text))
    return searched.withColumn("leaks", F.sort_array(F.array_distinct("leaks")))
