"""Reproducible splits, shuffles, batches and sample substitution.

All randomness is :func:`lmkit.functions.draws.uniform_draw` of a seed, a
purpose and a row key, so results never depend on partitioning or on other
rows. Orders over a whole split are computed with range partitioning: each
range partition is sorted locally and a small table of per-partition counts
gives the offsets. No step puts a whole split into a single window task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lmkit.functions.draws import epoch_purpose, uniform_draw
from lmkit.sources.warehouse import cut_lineage

TRAIN_BATCH = 64
VALID_BATCH = 8
BATCH_SIZES = {"train": TRAIN_BATCH, "valid": VALID_BATCH}


def split_samples(
    df: DataFrame,
    key: str = "image_path",
    weights: Sequence[float] = (0.9, 0.1),
    names: Sequence[str] = ("train", "valid"),
    seed: int = 42,
    method: str = "hash",
) -> DataFrame:
    """Add ``split``: rows go to ``names[i]`` when the draw of
    ``'<seed>:split:<key>'`` falls in the i-th cumulative weight interval.
    Splitting on the image path keeps all samples of an image together.

    ``method='spark'`` uses ``DataFrame.randomSplit`` instead: rows (not
    images) are split, and the result depends on the input partitioning, so
    it is only reproducible for an identically partitioned input."""
    if method == "spark":
        out = None
        for name, part in zip(names, df.randomSplit([float(w) for w in weights], seed)):
            labelled = part.withColumn("split", F.lit(name))
            out = labelled if out is None else out.unionByName(labelled)
        return out
    if method != "hash":
        raise ValueError(f"unknown split method {method!r}; use 'hash' or 'spark'")
    total = float(sum(weights))
    u = uniform_draw("split", F.col(key), seed)
    expr = None
    edge = 0.0
    for i, (w, name) in enumerate(zip(weights, names)):
        edge += w / total
        cond = u < F.lit(edge) if i < len(names) - 1 else F.lit(True)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn("split", expr)


def batch_size_of(split_col="split", sizes: dict[str, int] | None = None):
    sizes = sizes or BATCH_SIZES
    expr = None
    for name, size in sizes.items():
        cond = F.col(split_col) == name
        expr = F.when(cond, F.lit(size)) if expr is None else expr.when(cond, F.lit(size))
    return expr


def ordered_partitions(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort ``df`` by (groups, order) and tag each row with
    its partition ``_pid`` and index ``_local`` inside it. The result is
    checkpointed so the tags stay fixed if tasks are retried later.
    ``order_cols`` must make the order total (end with a unique key)."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("bigint"), 33),
        )
    )
    return cut_lineage(ranged)


def ordered_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    position_col: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row within its group in the total
    order ``order_cols``: a distributed ``row_number() - 1``."""
    tagged = ordered_partitions(df, group_cols, order_cols, num_partitions)
    stats = tagged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = tagged.join(offsets, ["_pid", *group_cols])
    pos = (F.col("_offset") + F.col("_local") - F.col("_first")).cast("bigint")
    return joined.withColumn(position_col, pos).drop("_pid", "_local", "_n", "_first", "_offset")


def with_epochs(df: DataFrame, epochs: int) -> DataFrame:
    """One copy of each row per epoch 1..epochs (a generator, not a join)."""
    return df.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))


def _order_draw(epoch: Column, seed: int) -> Column:
    return uniform_draw(epoch_purpose("shuffle", epoch), F.col("sample_id"), seed)


def _shard_draw(epoch: Column, seed: int, shards: int) -> Column:
    return F.floor(uniform_draw(epoch_purpose("shard", epoch), F.col("sample_id"), seed) * shards).cast("int")


def deal_to_shards(samples: DataFrame, epoch: int, seed: int = 42, shards: int = 1, batch_size: int = TRAIN_BATCH) -> DataFrame:
    """``samples`` of one split with the ``shard``, ``position`` and ``batch`` that
    :func:`shuffle_batches` gives them in ``epoch``, each shard in the partition
    of its number. Rows move once, with all their columns; a shard's order is
    taken where the shard is, as it is trained on by one task anyway."""
    dealt = (
        samples.where("sample_id is not null")
        .withColumn("shard", _shard_draw(F.lit(epoch), seed, shards))
        .withColumn("_u", _order_draw(F.lit(epoch), seed))
        .repartitionById(shards, F.col("shard"))
    )
    place = F.dense_rank().over(Window.partitionBy("shard").orderBy("_u", "sample_id")) - 1
    placed = dealt.withColumn("position", place.cast("bigint")).drop("_u")
    return placed.withColumn("batch", F.floor(F.col("position") / batch_size).cast("bigint"))


def shuffle_batches(
    samples: DataFrame,
    epochs: int = 5,
    seed: int = 42,
    shards: int = 1,
    sizes: dict[str, int] | None = None,
) -> DataFrame:
    """Per split and epoch, a fresh random order of ``samples`` (``sample_id``,
    ``split``) cut into batches; the last batch of a split may be short.

    Adds ``epoch``, ``position`` (0..n-1 within split, epoch and shard) and
    ``batch``. With ``shards > 1`` each sample is also assigned a ``shard``
    (a seeded draw per epoch) and orders are drawn per shard."""
    rows = with_epochs(samples, epochs)
    rows = rows.withColumn("_u", _order_draw(F.col("epoch"), seed))
    groups = ["split", "epoch"]
    if shards > 1:
        rows = rows.withColumn("shard", _shard_draw(F.col("epoch"), seed, shards))
        groups.append("shard")
    pos = ordered_positions(rows, groups, ["_u", "sample_id"])
    batch = F.floor(F.col("position") / batch_size_of("split", sizes)).cast("bigint")
    return pos.withColumn("batch", batch).drop("_u")


def sample_batch(samples: DataFrame, k: int = 8, seed: int = 42, draw: int = 0) -> DataFrame:
    """One random batch of ``min(k, n)`` distinct samples, as a loader's
    ``next(iter(...))`` draws. Each draw number gives a fixed batch; the top-k
    runs as a per-partition partial top-k, never a full sort."""
    u = uniform_draw(F.lit(f"draw-{draw}"), F.col("sample_id"), seed)
    top = samples.select("sample_id").distinct().withColumn("_u", u).orderBy("_u", "sample_id").limit(k)
    slot = F.row_number().over(Window.orderBy("_u", "sample_id")) - 1
    return top.select(F.lit(draw).alias("draw"), slot.cast("int").alias("slot"), "sample_id")


def substitute_forward(
    df: DataFrame, group_cols: Sequence[str], order_col: str, ok_col: str, out_col: str
) -> DataFrame:
    """For each row, the ``order_col`` value of the first row at or after it
    (within its group, in ``order_col`` order) whose ``ok_col`` is true,
    wrapping to the start of the group; null when no row of the group is ok.

    Rows are range-partitioned; a forward fill runs inside each partition and
    a small per-partition table carries the fill across partition edges."""
    tagged = ordered_partitions(df, group_cols, [order_col])
    candidate = F.when(F.col(ok_col), F.col(order_col))
    # Backwards, so that the frame grows by one row at a time.
    ahead = Window.partitionBy("_pid", *group_cols).orderBy(F.desc("_local")).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn("_next_local", F.last(candidate, ignorenulls=True).over(ahead))
    firsts = tagged.filter(F.col(ok_col)).groupBy("_pid", *group_cols).agg(
        F.min_by(F.col(order_col), F.col("_local")).alias("_first_ok")
    )
    whole = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Partitions without any ok row take the carry of the nearest partition
    # after them; every (group, partition) pair gets its own carry row.
    parts = tagged.select("_pid", *group_cols).distinct()
    firsts_by_pid = firsts.select("_pid", *group_cols, "_first_ok")
    pcarry = parts.join(firsts_by_pid, ["_pid", *group_cols], "left")
    after_w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(1, Window.unboundedFollowing)
    pcarry = pcarry.select(
        "_pid",
        *group_cols,
        F.first("_first_ok", ignorenulls=True).over(after_w).alias("_after"),
        F.first("_first_ok", ignorenulls=True).over(whole).alias("_wrap"),
    )
    out = local.join(pcarry, ["_pid", *group_cols], "left")
    filled = F.coalesce(F.col("_next_local"), F.col("_after"), F.col("_wrap"))
    return out.withColumn(out_col, filled).drop("_pid", "_local", "_next_local", "_after", "_wrap")


def split_sizes(splits: DataFrame, sizes: dict[str, int] | None = None) -> DataFrame:
    """Samples per split and steps per epoch, ``ceil(samples / batch_size)``."""
    counted = splits.groupBy("split").agg(F.count(F.lit(1)).alias("samples"))
    bs = batch_size_of("split", sizes)
    return counted.select(
        "split",
        "samples",
        bs.cast("int").alias("batch_size"),
        F.ceil(F.col("samples") / bs).cast("bigint").alias("steps"),
    )


def running_totals(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value: str, prefix: str = "_run"
) -> DataFrame:
    """Add ``<prefix>_sum`` and ``<prefix>_n``: the sum and count of non-null
    ``value`` over rows of the group up to and including this one, in the
    total order ``order_cols``. Computed per range partition plus a small
    table of per-partition totals, so a huge group spans many tasks."""
    tagged = ordered_partitions(df, group_cols, order_cols)
    upto = Window.partitionBy("_pid", *group_cols).orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
    v = F.col(value)
    local = tagged.withColumn("_ls", F.sum(v).over(upto)).withColumn("_ln", F.count(v).over(upto))
    totals = tagged.groupBy("_pid", *group_cols).agg(F.sum(v).alias("_ts"), F.count(v).alias("_tn"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *group_cols, F.sum("_ts").over(before).alias("_os"), F.sum("_tn").over(before).alias("_on")
    )
    out = local.join(offsets, ["_pid", *group_cols], "left")
    # A null partial sum means no non-null value so far; keep NaN and
    # infinities as arithmetic gives them.
    total_sum = F.when(F.col("_os").isNull(), F.col("_ls")).when(F.col("_ls").isNull(), F.col("_os")).otherwise(
        F.col("_os") + F.col("_ls")
    )
    return out.select(
        *df.columns,
        total_sum.alias(f"{prefix}_sum"),
        (F.coalesce(F.col("_on"), F.lit(0)) + F.col("_ln")).alias(f"{prefix}_n"),
    )


def later_minimum(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value: str, out_col: str
) -> DataFrame:
    """Add ``out_col``: the minimum of ``value`` over the rows after this one
    in its group (total order ``order_cols``); null for the last row. Range
    partitioned, with a small table carrying minima across partitions."""
    tagged = ordered_partitions(df, group_cols, order_cols)
    # Backwards, so that the frame grows by one row at a time.
    after = Window.partitionBy("_pid", *group_cols).orderBy(F.desc("_local")).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumn("_lm", F.min(value).over(after))
    mins = tagged.groupBy("_pid", *group_cols).agg(F.min(value).alias("_pm"))
    later = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(1, Window.unboundedFollowing)
    carry = mins.select("_pid", *group_cols, F.min("_pm").over(later).alias("_cm"))
    out = local.join(carry, ["_pid", *group_cols], "left")
    m = F.when(F.col("_lm").isNull(), F.col("_cm")).when(F.col("_cm").isNull(), F.col("_lm")).otherwise(
        F.least(F.col("_lm"), F.col("_cm"))
    )
    return out.select(*df.columns, m.alias(out_col))
