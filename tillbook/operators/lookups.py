"""Join a large, possibly skewed DataFrame with a lookup table that has few rows per key.

A *salted* join shuffles both sides, distributes the rows of each hot key across several tasks, and replicates that
key's lookup rows to each of them. ``LookupTable`` materializes the table first to measure its actual size, and
uses a broadcast join instead if it is small enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillbook.storage import cached, materialize, store

SALT = "_salt"
_SAMPLE_RATE = 0.001
# Maximum number of salts across all keys, allocated in proportion to each key's row count.
_MAX_SALTS = 2**16
# Counts below this are sampling noise, or too small to matter.
_MIN_SAMPLES_PER_SALT = 16


class SaltPlan:
    """Salt counts for the hot keys detected in a sample. Salting affects only partitioning, never results.

    Salts of a hot key start at 1, and all other keys use salt 0. ``expected_rows`` estimates the full table's
    row count from the sample and its ``sample_rate``.
    """

    def __init__(self, sampled_keys: DataFrame, sample_rate: float = 1.0):
        self._keys = sampled_keys.columns
        self._hot = None
        with cached(sampled_keys) as sample:
            sample_count = sample.count()
            self.expected_rows = sample_count / sample_rate
            samples_per_salt = max(_MIN_SAMPLES_PER_SALT, sample_count / _MAX_SALTS)
            if sample_count >= 2 * samples_per_salt:
                salt_counts = sample.groupBy(*self._keys).agg(
                    F.floor(F.count("*") / samples_per_salt).alias("_salts")
                )
                hot_keys = materialize(salt_counts.where("_salts > 1").repartition(1))
                self._hot = None if hot_keys.isEmpty() else hot_keys

    @classmethod
    def of(cls, keys: DataFrame) -> SaltPlan:
        """Build a salt plan by sampling a DataFrame of keys."""
        return cls(keys.sample(_SAMPLE_RATE, seed=1), _SAMPLE_RATE)

    def counts(self) -> list[Row]:
        """Collect each hot key, followed by its salt count. The result size is bounded."""
        return [] if self._hot is None else self._hot.collect()

    def deal(self, rows: DataFrame, *hash_columns: str) -> DataFrame:
        """Add the ``SALT`` column by hashing ``hash_columns``, which should vary within a hot key."""
        if self._hot is None:
            return rows.withColumn(SALT, F.lit(0))
        salt = F.coalesce(F.pmod(F.xxhash64(*hash_columns), "_salts") + 1, F.lit(0))
        return (
            broadcast_left_join(rows, self._hot, self._keys)
            .withColumn(SALT, salt)
            .drop("_salts")
        )

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        how: str = "inner",
        *,
        salt: str,
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Perform a salted inner, left, left semi or left anti join on the plan's keys plus ``also_on``."""
        join_keys = [*self._keys, *also_on]
        if self._hot is None:
            return rows.join(table, join_keys, how)
        salts = F.coalesce(F.sequence(F.lit(1), "_salts"), F.array(F.lit(0)))
        replicated_df = (
            broadcast_left_join(table, self._hot, self._keys)
            .withColumn(SALT, F.explode(salts))
            .drop("_salts")
        )
        return (
            self.deal(rows, salt)
            .join(replicated_df, [*join_keys, SALT], how)
            .drop(SALT)
        )


class LookupTable:
    """A materialized table with few rows per key, reusable across joins."""

    def __init__(self, table: DataFrame):
        self._stored = store(table)
        self.rows = self._stored.rows

    def join(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        *,
        salt: str,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``rows`` to this table using a broadcast or salted join: inner, left, left semi or left anti.

        ``salt`` is a column that varies within a hot key. Hot keys are detected by sampling ``rows``, or
        ``like`` if given, which has the same keys but is cheaper to evaluate.
        """
        if self._stored.fits_broadcast():
            return rows.join(F.broadcast(self.rows), list(keys), how)
        return SaltPlan.of((rows if like is None else like).select(*keys)).join(
            rows, self.rows, how, salt=salt
        )


def broadcast_left_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left join. ``table`` is broadcast, so its size must be bounded."""
    join_key = F.struct(*keys).alias("_key")
    lookup_df = table.select(join_key, *table.drop(*keys).columns)
    return (
        rows.select("*", join_key)
        .join(F.broadcast(lookup_df), "_key", "left")
        .drop("_key")
    )
