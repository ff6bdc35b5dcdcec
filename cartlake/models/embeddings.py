"""Item embeddings in which consecutively viewed items are close together.

The embeddings factorise the pointwise mutual information (PMI) of adjacent views, as skip-gram
training does implicitly (Levy and Goldberg, 2014). Unlike MLlib's Word2Vec, alternating least
squares (ALS) keeps the vectors distributed, and its cost scales with the number of distinct item
pairs rather than the number of events.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    exists,
    inline,
    lit,
    log,
    log1p,
    pmod,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cartlake.functions.events import VIEW, is_event
from cartlake.functions.nulls import all_not_null
from cartlake.operators.joins import skew_join
from cartlake.operators.ranking import with_global_rank
from cartlake.sources.scratch import materialize
from cartlake.visitors.browsing import adjacent_items

# ALS solves each block in memory, so scale the number of blocks rather than their size.
PAIRS_PER_BLOCK = 2_000_000
MIN_BLOCKS = 8

# Approximate number of items per task when summing neighbour vectors.
ITEMS_PER_TASK = 400_000

# Weight of an item's own factors relative to the mean of its neighbours' factors.
SELF_WEIGHT = 0.5


def item_embeddings(
    events: DataFrame, dimensions: int = 24, iterations: int = 4, seed: int = 0
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each viewed item.

    The dot product of two embeddings is their cosine similarity. ``steps`` is the number of
    transitions a vector is based on, which indicates its reliability. Factors are noisy for rarely
    viewed items, so each item is smoothed toward the mean of its neighbours. Items with no
    training signal get the same default vector.
    """
    views = events.filter(is_event(VIEW) & all_not_null("itemid"))
    pairs = adjacent_items(views)
    factors = materialize(
        _fit_item_factors(pairs, dimensions, iterations, seed), "item-factors"
    )
    item_vector = col("own")
    axes = range(dimensions)
    centroid = factors.agg(*(avg(item_vector[axis]) for axis in axes)).first()
    factors = factors.withColumn(
        "own", array(*(item_vector[axis] - centroid[axis] for axis in axes))
    )

    smoothed = zip_with(
        _l2_normalize(item_vector),
        _l2_normalize(col("pull")),
        lambda a, b: SELF_WEIGHT * a + b,
    )
    default_vector = array_repeat(lit(1.0), dimensions)
    vector = col("vector")
    return (
        views.select("itemid")
        .distinct()
        .join(_weighted_neighbour_sums(pairs, factors, dimensions), "itemid", "left")
        .join(factors, "itemid", "left")
        .withColumn("vector", coalesce(smoothed, "pull"))
        .withColumn(
            "vector",
            when(exists(vector, lambda x: x != 0), vector).otherwise(default_vector),
        )
        .select(
            "itemid",
            _l2_normalize(vector).cast("array<float>").alias("embedding"),
            "steps",
        )
        .fillna(0, "steps")
    )


def _weighted_neighbour_sums(
    pairs: DataFrame, factors: DataFrame, dimensions: int
) -> DataFrame:
    """Return each item's total ``steps`` and step-weighted sum of neighbour vectors (``pull``).

    Each vector is shuffled once per item block that needs it, rather than once per pair.
    """
    num_blocks = max(MIN_BLOCKS, factors.count() // ITEMS_PER_TASK)
    block_id = pmod(xxhash64("itemid"), num_blocks).cast("int")
    items_by_neighbour = (
        pairs.withColumn("block", block_id)
        .repartition("neighbour", "block")
        .groupBy("neighbour", "block")
        .agg(collect_list(struct("itemid", "steps")).alias("askers"))
        .select("neighbour", "block", "askers.itemid", "askers.steps")
    )
    weighted = (
        zeroifnull(col("own")[axis]) * col("steps") for axis in range(dimensions)
    )
    return (
        skew_join(items_by_neighbour, factors.toDF("neighbour", "own"), ["neighbour"])
        .drop("neighbour")
        .repartitionById(num_blocks, "block")
        .select("block", "own", inline(arrays_zip("itemid", "steps")))
        .groupBy("block", "itemid")
        .agg(array(*map(F.sum, weighted)).alias("pull"), F.sum("steps").alias("steps"))
        .drop("block")
    )


def _fit_item_factors(
    pairs: DataFrame, dimensions: int, iterations: int, seed: int
) -> DataFrame:
    """Fit an ALS factor vector (``own``) for each item that has a positive association."""
    items = pairs.groupBy("itemid").agg(F.sum("steps").alias("steps"))
    pair_count = pairs.count()
    if pair_count == 0:
        return items.select("itemid", array_repeat(lit(0.0), dimensions).alias("own"))

    # ALS requires 32-bit ids, but item ids are 64-bit.
    indexed_items = with_global_rank(items, ["itemid"], "id")
    num_blocks = max(MIN_BLOCKS, pair_count // PAIRS_PER_BLOCK)
    model = ALS(
        rank=dimensions,
        maxIter=iterations,
        ratingCol="association",
        implicitPrefs=True,
        alpha=20.0,
        regParam=3.0,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        checkpointInterval=2,
        seed=seed,
    ).fit(_positive_associations(pairs, indexed_items))

    # Either factor matrix alone gives similar vectors to items that share neighbours. Summing
    # both, as GloVe does, also makes directly adjacent items similar.
    factor_sum = zip_with(
        _l2_normalize(col("row")), _l2_normalize(col("column")), lambda a, b: a + b
    )
    return (
        indexed_items.join(model.userFactors.toDF("id", "row"), "id")
        .join(model.itemFactors.toDF("id", "column"), "id")
        .withColumn("sum", factor_sum)
        .select("itemid", _l2_normalize(col("sum")).alias("own"))
    )


def _positive_associations(pairs: DataFrame, indexed_items: DataFrame) -> DataFrame:
    """Return item pairs with positive PMI, scored as PMI weighted by the log transition count.

    Raw counts would bias every item toward the best sellers, which are adjacent to everything,
    so the count is used only as a confidence weight.
    """
    items = indexed_items.select("itemid", "id", col("steps").cast("double"))
    entries = pairs.filter(col("itemid") < col("neighbour"))
    entries = skew_join(
        entries, items.toDF("itemid", "user", "user_steps"), ["itemid"], "inner"
    )
    entries = skew_join(
        entries, items.toDF("neighbour", "item", "item_steps"), ["neighbour"], "inner"
    )
    expected_steps = (
        col("user_steps")
        * col("item_steps")
        / indexed_items.agg(F.sum("steps")).scalar()
    )
    association = log(col("steps") / expected_steps) * log1p("steps")
    entries = entries.select("user", "item", association.alias("association"))
    reversed_pair = struct(col("item").alias("user"), col("user").alias("item"))
    symmetric_pairs = inline(array(struct("user", "item"), reversed_pair))
    # Materialize so that ALS does not run the joins twice.
    entries = materialize(entries.filter(col("association") > 0), "associations")
    return entries.select(symmetric_pairs, "association")


def _l2_normalize(vector: Column) -> Column:
    def divide_by_norm(squared_norm: Column) -> Column:
        return transform(
            vector, lambda x: zeroifnull(try_divide(x, sqrt(squared_norm)))
        )

    return aggregate(vector, lit(0.0), lambda acc, x: acc + x * x, divide_by_norm)
