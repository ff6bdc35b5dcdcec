"""Pairwise comparison within arbitrarily large buckets, using tasks of bounded size.

A bucket's members are hashed into numbered blocks, and a *tile* is a single block or a pair of
blocks. Pairs exist only in a tile's arrays and are never materialized as rows. Members of the same
component do not need to be compared.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from cartlake.operators.joins import repartition_for_fanout

TILE_KEY = ("bucket", "low_block", "high_block")


def count_blocks(members: DataFrame, block_fraction: Column) -> DataFrame:
    """Find each bucket's ``largest`` component and count the blocks ``inside`` and ``outside`` it.

    Each member has a ``component``, and ``block_fraction`` is the fraction of a block it occupies.
    """
    return (
        members.groupBy("bucket", "component")
        .agg(F.sum(block_fraction).alias("share"))
        .groupBy("bucket")
        .agg(
            max_by("component", struct("share", "component")).alias("largest"),
            ceil(F.max("share")).alias("inside"),
            ceil(F.sum("share") - F.max("share")).alias("outside"),
        )
    )


def replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to its tiles. Requires the bucket's :func:`count_blocks` columns.

    The largest component is assigned to the last blocks. These are not paired with each other, so
    the work is linear for a bucket dominated by one component.
    """
    in_largest = col("component") == col("largest")
    node_hash = xxhash64("node")
    num_inside = col("inside")
    num_outside = col("outside")
    block = when(in_largest, num_outside + pmod(node_hash, num_inside)).otherwise(
        pmod(node_hash, num_outside)
    )
    num_paired_blocks = when(in_largest, num_outside).otherwise(
        num_outside + num_inside
    )
    return (
        members.filter(num_outside > 0)
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_paired_blocks - 1)))
        .withColumn("low_block", least("block", "partner"))
        .withColumn("high_block", greatest("block", "partner"))
        .drop("partner", "largest", "inside", "outside")
    )


def for_each_tile(
    tiled_df: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``compare`` to each tile and return the combined results."""
    return (
        repartition_for_fanout(tiled_df, TILE_KEY)
        .groupBy(*TILE_KEY)
        .applyInArrow(compare, schema)
    )


def build_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a boolean matrix that selects each row pair assigned to this tile exactly once."""
    block = tile["block"].to_numpy()
    if tile["low_block"][0] == tile["high_block"][0]:
        return np.triu(np.ones((len(block), len(block)), bool), 1)
    return block[:, None] < block
