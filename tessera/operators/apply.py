"""Running user Python functions per partition or per group.

These are the slow path: rows cross into Python workers as Arrow batches.
Use them only where a built-in expression cannot state the logic, and select
the needed columns first, because nothing is pruned or pushed through them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FrameFn = Callable[[pd.DataFrame], pd.DataFrame]


def map_partitions(df: DataFrame, fn: FrameFn, schema: T.StructType | str,
                   whole_partition: bool = False) -> DataFrame:
    """Apply a frame -> frame function to every partition; the schema is declared.

    By default the function sees each Arrow batch of a partition separately,
    which keeps memory flat; ``whole_partition=True`` hands it the partition as
    one frame (the whole partition must then fit in the worker's memory).  The
    output may have more or fewer rows than the input.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if whole_partition:
            frames = list(batches)
            if frames:
                yield fn(pd.concat(frames, ignore_index=True))
            return
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def partition_reduce(df: DataFrame, partial: FrameFn, schema: T.StructType | str,
                     keys: Sequence[str], combine: dict[str, str]) -> DataFrame:
    """Partial results per partition, combined into one table-wide result on Spark.

    ``partial`` maps a batch to partial results keyed by ``keys``; ``combine``
    names the Spark aggregate (sum, min, max) merging each value column, so the
    result never depends on how the table is partitioned.
    """
    partials = map_partitions(df, partial, schema)
    aggs = [getattr(F, how)(F.col(col)).alias(col) for col, how in combine.items()]
    return partials.groupBy(*keys).agg(*aggs)


def map_groups(df: DataFrame, keys: Sequence[str],
               fn: Callable[[tuple, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
               schema: T.StructType | str, order: Sequence[str] = ()) -> DataFrame:
    """Apply ``fn(key, frames) -> frames`` to every group of rows sharing ``keys``.

    A group's rows come in the given order, as an iterator of frames, so a
    function that works through them holds one batch at a time, however large
    the group.  Missing key values form a group, with None in ``key``.
    """
    keys = list(keys)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, pd.DataFrame]]:
        for batch in batches:
            for key, frame in batch.groupby(keys, dropna=False, sort=False):
                yield tuple(None if pd.isna(k) else k for k in key), frame

    def per_group(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows are sorted by key, so the pieces of a group follow each other.
        for key, group in groupby(pieces(batches), key=itemgetter(0)):
            yield from fn(key, map(itemgetter(1), group))

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInPandas(per_group, schema)


def reduce_groups(df: DataFrame, keys: Sequence[str], reducer: FrameFn,
                  schema: T.StructType | str) -> DataFrame:
    """Per-group reduction by a user function, safe for many and for huge groups.

    ``reducer`` maps a frame holding rows of one or more groups to one row per
    group it saw, with the same columns as its input (for example a pandas
    ``groupby(keys).max()``), so it can be applied again to its own output.

    It runs first on every Arrow batch where the rows lie: a hot key is thereby
    reduced inside every task holding it.  The partial rows are then brought
    together and sorted by key, and reduced again batch by batch; the last
    group of a batch is carried over, as it may go on.  No step holds more
    than a batch and one row.
    """
    keys = list(keys)

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield reducer(batch)

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_group = None
        for batch in batches:
            if batch.empty:
                continue
            last = batch.iloc[-1]
            rows = reducer(batch if open_group is None else pd.concat([open_group, batch]))
            goes_on = pd.Series(True, rows.index)
            for key in keys:
                goes_on &= rows[key].isna() if pd.isna(last[key]) else rows[key] == last[key]
            yield rows[~goes_on]
            open_group = rows[goes_on]
        if open_group is not None:
            yield open_group

    partial = df.mapInPandas(per_batch, schema)
    return partial.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(merged, schema)
