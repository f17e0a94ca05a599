"""Joins between large fact tables and lookup tables with one row per join key."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
)
from pyspark.sql.types import NumericType

from tripdock.functions.names import backquoted
from tripdock.workspace import materialize, materialize_with_aggregates

BROADCAST_BYTES_SETTING = "spark.tripdock.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.tripdock.rowsPerTask"

_DEFAULT_BROADCAST_BYTES = 64 << 20
_DEFAULT_ROWS_PER_TASK = 250_000
_FIELD_BYTES = 16
_BLOOM_WORD_INDEX_BITS = 22

# Any key outside the N most frequent accounts for less than 1/N of the rows.
_MAX_HOT_KEYS = 10_000

# Key frequencies in a stream aren't known in advance, so every key gets this many salt values.
_STREAM_SALTS = 32


def total_bytes_sql(rows: DataFrame, where: str = "true") -> str:
    """Build a SQL aggregate that estimates the in-memory size of the rows matching ``where``."""
    non_numeric_cols = [
        backquoted(field.name)
        for field in rows.schema
        if not isinstance(field.dataType, NumericType)
    ]
    length_terms = "".join(
        f" + zeroifnull(octet_length(string({name})))" for name in non_numeric_cols
    )
    return f"zeroifnull(sum(if({where}, {_FIELD_BYTES * len(rows.columns)}L{length_terms}, 0)))"


def fits_broadcast(rows: DataFrame, size_bytes: int | None = None) -> bool:
    """Return whether ``rows`` is smaller than ``spark.tripdock.broadcastBytes``.

    Omitting ``size_bytes`` triggers a scan, so ``rows`` should be materialized in that case.
    """
    if size_bytes is None:
        size_bytes = rows.selectExpr(total_bytes_sql(rows)).collect()[0][0]
    return size_bytes < int(
        rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
    )


class Lookup:
    """A materialized lookup table with one row per join key.

    Its size is estimated once, unless ``size_bytes`` is given. A small lookup is broadcast. A large one uses a shuffle
    join, with hot keys salted in proportion to their row counts.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], size_bytes: int | None = None
    ):
        self.rows = rows
        self.keys = list(keys)
        self._size_bytes = size_bytes

    @classmethod
    def computed(cls, rows: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Build a lookup from any DataFrame, materializing it and estimating its size in one pass."""
        materialized, aggregates = materialize_with_aggregates(
            rows, size_bytes=total_bytes_sql(rows)
        )
        return cls(materialized, keys, aggregates["size_bytes"])

    @cached_property
    def is_small(self) -> bool:
        """Whether the lookup is small enough to broadcast."""
        return fits_broadcast(self.rows, self._size_bytes)

    def part(self, *columns: str, where: str | None = None) -> "Lookup":
        """Return a lookup with only the join keys and ``columns``, optionally filtered by ``where``.

        The result may be small enough to broadcast even if the full lookup isn't.
        """
        filtered = self.rows.filter(where) if where else self.rows
        return Lookup(
            filtered.select(*self.keys, *columns),
            self.keys,
            self._size_bytes if self.is_small else None,
        )

    def join(
        self,
        facts: DataFrame,
        how: str = "inner",
        *,
        names: dict[str, str] | None = None,
        salted: bool = True,
    ) -> DataFrame:
        """Join ``facts`` (the left side) to the lookup on its keys.

        Args:
            facts: DataFrame containing the join key columns.
            how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
            names: Mapping used to rename lookup columns, including join keys.
            salted: Whether to salt hot keys when the lookup is large, at the cost of an extra pass over ``facts``.
                If false, use a plain join and leave skew handling to adaptive query execution (AQE).
        """
        names = names or {}
        lookup = self.rows.withColumnsRenamed(names) if names else self.rows
        keys = [names.get(key, key) for key in self.keys]
        if self.is_small:
            return facts.join(broadcast(lookup), keys, how)
        return (
            _salted_join(facts, lookup, keys, how)
            if salted
            else facts.join(lookup, keys, how)
        )


def join_aggregate(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to an aggregate with one row per key, allowing AQE skew join optimization.

    AQE splits skewed partitions only if both sides of the join come directly from a shuffle. An aggregate that is
    already partitioned by the join key doesn't, so it is rebalanced first.
    """
    return rows.join(aggregated.hint("rebalance"), list(keys), how)


def apply_bloom_filter(
    rows: DataFrame, hash_col: Column, hashes: DataFrame
) -> DataFrame:
    """Keep rows whose 64-bit ``hash_col`` may be in the single-column ``hashes``, without shuffling ``rows``.

    The Bloom filter has at most 2**22 words, and each hash sets three bits in one word. Only the filter is broadcast,
    regardless of the number of hashes. The false positive rate is about 1% at 20 million hashes.
    """
    return (
        _probe_bloom_filter(rows, hash_col, hashes, "inner")
        .filter("_mask & _bits = _bits")
        .select(*rows.columns)
    )


def with_bloom_filter_flag(
    rows: DataFrame, hash_col: Column, hashes: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row would pass :func:`apply_bloom_filter`."""
    return _probe_bloom_filter(rows, hash_col, hashes, "left").select(
        *rows.columns, expr("_mask & _bits <=> _bits").alias(output_col)
    )


def _probe_bloom_filter(
    rows: DataFrame, hash_col: Column, hashes: DataFrame, how: str
) -> DataFrame:
    """Build the Bloom filter and join each row's hash ``_bits`` to the ``_mask`` of the matching word."""

    def get_probe_columns(value: Column) -> dict[str, Column]:
        one = lit(1).cast("bigint")
        a, b, c = (
            call_function("shiftleft", one, (shiftright(value, shift) % 64).cast("int"))
            for shift in (0, 6, 12)
        )
        return {
            "_word": shiftrightunsigned(value, 64 - _BLOOM_WORD_INDEX_BITS),
            "_bits": a.bitwiseOR(b).bitwiseOR(c),
        }

    bloom_filter = (
        hashes.withColumns(get_probe_columns(hashes[0]))
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_mask"))
    )
    return rows.withColumns(get_probe_columns(hash_col)).join(
        broadcast(materialize(bloom_filter)), "_word", how
    )


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    if facts.isStreaming:
        num_salts = lit(_STREAM_SALTS)
    else:
        hot_keys = broadcast(_find_hot_keys(facts, keys))
        facts = facts.join(hot_keys, keys, "left")
        lookup = lookup.join(hot_keys, keys, "left")
        num_salts = coalesce("_salts", lit(1))
    # Salting by input partition ID spreads even exact duplicates and is deterministic across task retries.
    salted_facts = facts.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt", "_salts")


def _find_hot_keys(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Return up to ``_MAX_HOT_KEYS`` keys with too many rows for one task, and the number of ``_salts`` each needs."""
    rows_per_task = int(
        facts.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK))
    )
    salt_counts = facts.groupBy(*keys).agg(
        ceil(count("*") / rows_per_task).alias("_salts")
    )
    return materialize(
        salt_counts.filter("_salts > 1").orderBy(desc("_salts")).limit(_MAX_HOT_KEYS)
    )
