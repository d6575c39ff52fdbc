"""Small test corpora and helpers. All text is synthetic, including the corrupted samples."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "word",
    "Two WORDS",
    "it's they'll we've I'M 'd''t",
    "a\x00b \x1c\x1f \x85 \xa0 \u2003 \u2028 \ufeff end  \n\n  x",
    "ÉCOLE İstanbul ß ǅ e\u0301 ½ ٣",
    "😀😀 👩‍👩‍👧 𝒳 中文字符 한국어",
    "<|endoftext|> \\ \\n ### </turn>",
    "same same same same same same same same same same same same",
    "line one\nline one\n\n \n \nline one\r\nline one",
]
# Column names that the operators add or use internally.
CONFLICTING_COLUMN_NAMES = (
    "row id tie key number rank lot digest earlier spans count token size block part turns text_hash start end "
    "component fingerprint symbols rare held_out script kept reasons secrets leaks shard slot signature "
    "_slice _salt _key _cuts"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts with different seeds have no word sequence in common."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéñ"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    texts = list(texts)
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(
        {**extra_columns, "with.dot": F.create_map(F.lit("a"), F.lit(1))}
    )


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    """Collect rows as dictionaries keyed by ``id_column``, asserting that the ids are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_operators(df: DataFrame) -> None:
    assert not re.search(
        "EvalPython|InArrow|InPandas|ExistingRDD", get_physical_plan(df)
    )
