"""Suggest categories from the words in an item's title and other attributes.

Each item is assigned the category whose TF-IDF centroid has the highest cosine similarity (Rocchio,
1971). The model is a sparse table of word-category weights that is joined to the items. MLlib's
classifiers would hold a dense word-by-category matrix on a single machine.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    sqrt,
    struct,
    when,
    xxhash64,
)

from cartlake.functions.nulls import all_not_null
from cartlake.items.properties import (
    CATEGORY,
    get_current_categories,
    current_properties,
)
from cartlake.models.common import to_micro_units
from cartlake.operators.joins import skew_join
from cartlake.operators.ranking import with_global_rank
from cartlake.sources.scratch import materialize

# Each task scores one tile: TILE_ITEMS items by TILE_BANDS bands of BAND_CATEGORIES categories.
TILE_ITEMS = 20_000
TILE_BANDS = 16
BAND_CATEGORIES = 32
MIN_BLOCKS = 2


def suggest_categories(props: DataFrame, cutoff: date) -> DataFrame:
    """Return ``predicted_category`` and ``known_category`` for each new or uncategorised item.

    The model is trained on categorised items first recorded before ``cutoff``. Items with no
    weighted words fall back to the largest category.
    """
    items = (
        props.filter(all_not_null("itemid"))
        .groupBy("itemid")
        .agg(F.min("date").alias("first_recorded"))
        .join(get_current_categories(props), "itemid", "left")
    )
    is_training = all_not_null(CATEGORY, "first_recorded") & (
        col("first_recorded") < cutoff
    )
    items = materialize(
        items.select("itemid", CATEGORY, is_training.alias("teaches")), "items"
    )
    words = materialize(item_words(props), "item-words")
    weights = fit_category_weights(words, items.filter("teaches"))
    category_sizes = items.filter("teaches").groupBy(CATEGORY).count()
    largest_category = (
        category_sizes.orderBy(desc("count"), CATEGORY)
        .limit(1)
        .select(CATEGORY)
        .scalar()
    )
    items_to_score = items.filter(~col("teaches"))
    predictions = predict_categories(
        words.join(items_to_score, "itemid", "left_semi"), weights
    )
    return items_to_score.join(predictions, "itemid", "left").select(
        "itemid",
        coalesce("winner", largest_category).alias("predicted_category"),
        col(CATEGORY).alias("known_category"),
    )


def item_words(props: DataFrame) -> DataFrame:
    """Return each distinct ``word`` in each item's current attributes, including attribute names.

    A word is a run of letters and digits. Category rows are excluded, regardless of case or
    surrounding whitespace, to prevent label leakage.
    """
    is_category = col("property").rlike(rf"(?iU)^\s*{CATEGORY}\s*$")
    attributes = current_properties(props.filter(~is_category))
    value_words = regexp_extract_all(lower("value"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    words = array_append(array_distinct(value_words), concat("property", lit(":")))
    return attributes.select("itemid", explode(words).alias("word")).distinct()


def fit_category_weights(words: DataFrame, labelled_items: DataFrame) -> DataFrame:
    """Compute each word's weight (``vote``) for every category in which it occurs.

    An item's weights sum to its cosine similarity with the category's centroid, multiplied by the
    norm of the item's vector, which is the same for all categories.
    """
    item_count = labelled_items.agg(count("*")).scalar()
    centroids = (
        words.join(labelled_items, "itemid")
        .groupBy("word", CATEGORY)
        .count()
        .withColumn("word_items", F.sum("count").over(Window.partitionBy("word")))
        .withColumn("rarity", log(item_count / col("word_items")))
        .withColumn("weight", col("count") * col("rarity"))
        .filter(col("weight") > 0)
    )
    centroids = materialize(centroids, "centroids")
    norms = centroids.groupBy(CATEGORY).agg(
        sqrt(F.sum(col("weight") ** 2)).alias("length")
    )
    word_weight = to_micro_units(col("rarity") * col("weight") / col("length")).alias(
        "vote"
    )
    return skew_join(centroids, norms, [CATEGORY]).select("word", CATEGORY, word_weight)


def predict_categories(words: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the top-scoring category (``winner``) for each item that has a weighted word.

    Ties go to the smaller category id. Common words have weights for nearly every category, so
    weights are never shuffled per item. Each tile receives a word's items and weights once and
    emits only the best score for each item.
    """
    words = materialize(words, "asked-words")
    weights = materialize(weights, "votes")
    ranked = with_global_rank(weights.select(CATEGORY).distinct(), [CATEGORY], "rank")
    category_index = materialize(
        ranked.select(CATEGORY, (col("rank") - 1).alias("place")), "places"
    )
    num_blocks = max(
        MIN_BLOCKS, 1 + words.select("itemid").distinct().count() // TILE_ITEMS
    )
    num_shards = 1 + category_index.count() // (TILE_BANDS * BAND_CATEGORIES)
    slots = [f"slot_{n}" for n in range(BAND_CATEGORIES)]

    block = pmod(xxhash64("itemid"), num_blocks).alias("block")
    inverted_index = words.groupBy("word", block).agg(
        collect_list("itemid").alias("items")
    )
    sharded_weights = _shard_weights(
        skew_join(weights, category_index, [CATEGORY]), slots
    )
    tile = (col("block") * num_shards + col("shelf")).cast("int").alias("tile")
    scores = (
        skew_join(inverted_index, sharded_weights, ["word"], "inner")
        .select(tile, "items", "bands")
        .repartitionById(num_blocks * num_shards, "tile")
        .select("tile", "items", inline("bands"))
        .select("tile", "band", *slots, explode("items").alias("itemid"))
        .groupBy("tile", "band", "itemid")
        .agg(*(F.sum(slot).alias(slot) for slot in slots))
    )
    max_score = greatest(*slots)
    index = col("band") * BAND_CATEGORIES + array_position(array(*slots), max_score) - 1
    best_index = F.min(struct(-max_score, index.alias("place")))["place"]
    predictions = skew_join(
        scores.groupBy("itemid").agg(best_index.alias("place")),
        category_index,
        ["place"],
    )
    return predictions.select("itemid", col(CATEGORY).alias("winner"))


def _shard_weights(weights: DataFrame, slots: list[str]) -> DataFrame:
    """Pivot each word's weights into ``bands``, grouped by shard (``shelf``).

    A shard holds the categories of one tile. Slots with no weight are null.
    """
    index = col("place")
    slot_aggs = (
        F.max(when(index % len(slots) == n, col("vote"))).alias(slot)
        for n, slot in enumerate(slots)
    )
    return (
        weights.select(
            "word", index, "vote", floor(index / len(slots) / TILE_BANDS).alias("shelf")
        )
        .repartition("word", "shelf")
        .groupBy("word", "shelf", floor(index / len(slots)).alias("band"))
        .agg(*slot_aggs)
        .groupBy("word", "shelf")
        .agg(collect_list(struct("band", *slots)).alias("bands"))
    )
