"""Joins on nullable or skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillhouse.sources.scratch import materialize

# Maximum size of a broadcast lookup, in estimated uncompressed bytes.
MAX_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_FIELD = 16

# Fraction of rows sampled to detect hot keys. This affects only how work is distributed.
_HOT_KEY_SAMPLE = 0.01

# Split hot keys into more chunks than tasks, because several chunks may hash to the same task.
_CHUNKS_PER_TASK = 8


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other.

    Unlike a plain join, Spark never fuses this with an adjacent aggregation on the same keys.
    That lets adaptive query execution split a hot key of ``left_df`` across many tasks.
    """
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def anti_join_history(
    batch_df: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch_df`` whose keys are absent from a much larger ``history``.

    A plain anti join would shuffle the entire history. Filtering it to the batch's keys first lets
    Spark broadcast those keys when they are few, so the history is only scanned.
    """
    existing_keys_df = join_null_safe(
        history.select(*keys), batch_df.select(*keys), keys, "left_semi"
    )
    return join_null_safe(batch_df, existing_keys_df, keys, "left_anti")


@dataclass(frozen=True)
class Lookup:
    """A materialized table with size statistics, used to choose a join strategy."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def store(cls, rows: DataFrame, label: str) -> "Lookup":
        """Write ``rows`` to shared scratch storage, recording row count and uncompressed size."""
        observation = Observation()
        materialized_df = materialize(
            rows.observe(observation, *_size_aggregates(rows)), label
        )
        return cls(
            materialized_df, observation.get["rows"], observation.get["bytes"] or 0
        )

    @classmethod
    def measure(cls, materialized_df: DataFrame) -> "Lookup":
        """Wrap an already materialized table, computing its size statistics in one pass."""
        stats = materialized_df.agg(*_size_aggregates(materialized_df)).first()
        return cls(materialized_df, stats["rows"], stats["bytes"] or 0)

    def select(self, *columns: Column | str) -> "Lookup":
        """Select or rename columns. The original size statistics remain an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    def fits_broadcast(self) -> bool:
        """Return whether the table is small enough to broadcast and the session allows it."""
        threshold = self.rows.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        )
        return self.n_bytes <= MAX_BROADCAST_BYTES and not threshold.startswith("-")

    def hinted(self) -> DataFrame:
        """Return the rows, with a broadcast hint if they fit. Use in joins without hot keys."""
        return F.broadcast(self.rows) if self.fits_broadcast() else self.rows


def _size_aggregates(rows: DataFrame) -> list[Column]:
    row_bytes = sum(
        _estimate_bytes(F.col(field.name), field.dataType) for field in rows.schema
    )
    return [F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")]


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(_estimate_bytes(value[field.name], field.dataType) for field in kind)
    payload_bytes = zero = F.lit(0).cast("bigint")
    if isinstance(kind, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
        )
    return F.coalesce(payload_bytes, zero) + _BYTES_PER_FIELD


def join_lookup(
    lines: DataFrame,
    lookup: Lookup,
    keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Use a broadcast join if the lookup is small enough, and :func:`join_salted` otherwise.

    In both cases ``tasks`` sets the join's parallelism; if omitted, Spark chooses it.
    """
    if lookup.fits_broadcast():
        return _maybe_repartition(lines, tasks, lines.columns).join(
            F.broadcast(lookup.rows), list(keys), how
        )
    return join_salted(lines, lookup.rows, keys, how, key_counts, tasks)


def join_salted(
    lines: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Perform an inner, left or semi join, salting hot keys of ``lines`` across several tasks.

    Adaptive query execution detects skew by compressed size, so it misses large numbers of
    identical rows. Pass ``key_counts`` if a materialized table has the row ``count`` per key;
    otherwise ``lines`` is sampled.
    """
    keys = list(keys)
    if key_counts is None:
        sample_df = lines.select(keys).sample(_HOT_KEY_SAMPLE, seed=0)
        key_counts = materialize(sample_df.groupBy(keys).count(), "key-counts")
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(num_partitions, _CHUNKS_PER_TASK * (tasks or 0))
    key_fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    salt_counts_df = key_counts.select(
        *keys, F.least("count", F.ceil(key_fraction * num_partitions)).alias("_salts")
    )

    # Each hot key fills more than one partition, so the partition count bounds the broadcast.
    hot_keys = Lookup.store(salt_counts_df.where(F.col("_salts") > 1), "hot-keys")
    if not hot_keys.n_rows:
        return _maybe_repartition(lines, tasks, keys).join(
            _maybe_repartition(lookup, tasks, keys), keys, how
        )
    hot_keys_df = F.broadcast(hot_keys.rows)
    num_salts = F.coalesce("_salts", F.lit(1))
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *lines.columns), num_salts)
    salted_df = lines.join(hot_keys_df, keys, "left").withColumn("_salt", salt)
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_df = lookup.join(hot_keys_df, keys, "left").withColumn(
        "_salt", exploded_salts
    )
    salted_keys = [*keys, "_salt"]
    salted_df = _maybe_repartition(salted_df, tasks, salted_keys)
    replicated_df = _maybe_repartition(replicated_df, tasks, salted_keys)
    return salted_df.join(replicated_df, salted_keys, how).drop("_salt", "_salts")


def _maybe_repartition(
    rows: DataFrame, tasks: int | None, keys: Sequence[str]
) -> DataFrame:
    return rows.repartition(tasks, *keys) if tasks else rows
