"""Item-to-item recommendations (Linden, Smith and York, 2003).

The model is a sparse table of association rules learned from visitors' item transitions. Scoring
is a join against this table, whereas a factor model would compare every visitor with every item.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    get,
    isnull,
    log1p,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from cartlake.functions.events import CART, PURCHASE, VIEW, is_counted_event, is_event
from cartlake.functions.nulls import all_not_null
from cartlake.operators.copies import explode_numbered_duplicates, union_all
from cartlake.operators.joins import (
    MAX_HOT_KEYS,
    skew_join,
    salted_join,
    repartition_for_fanout,
)
from cartlake.operators.ranking import (
    top_n_per_group,
    with_global_rank,
    with_group_rank,
)
from cartlake.sources.scratch import materialize
from cartlake.visitors.browsing import adjacent_items
from cartlake.visitors.funnel import VISITOR_ITEM_KEYS

# Implicit feedback weight of each event type.
EVENT_WEIGHTS = {VIEW: 1, CART: 3, PURCHASE: 5}

# The maximum rule depth grows by this factor on each iteration.
RULE_DEPTH_FACTOR = 8

# Extra rules per item to read in the first pass, since some point to already seen items.
RULE_OVERFETCH_FACTOR = 2
CANDIDATES_PER_TASK = 2_000_000

# Visitors or items with more rows than this are hot keys and are split across tasks.
HOT_KEY_THRESHOLD = 10_000


def recommend(history: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` unseen items from ``history`` for each of its visitors.

    An item's score is the maximum, over rules from the visitor's items, of rule confidence times
    interest in the source item. Remaining slots are filled by popularity, with scores from 0 down
    toward -1, so a visitor gets fewer than ``count`` only if they have seen nearly every item.
    """
    interactions = history.filter(
        is_counted_event() & all_not_null(*VISITOR_ITEM_KEYS, "timestamp")
    )
    interests = materialize(visitor_interests(interactions), "interests")
    rules = materialize(item_rules(interactions), "item-rules")
    items_per_visitor = materialize(interests.groupBy("visitorid").count(), "visitors")
    hot_visitors = _find_hot_keys(items_per_visitor, "visitorid")
    non_hot_interests = interests.join(
        broadcast(hot_visitors), "visitorid", "left_anti"
    )
    initial_recs = materialize(
        _initial_recommendations(non_hot_interests, rules, count), "first-lists"
    )

    def get_interests(visitors: DataFrame) -> DataFrame:
        visitors = materialize(visitors.select("visitorid").distinct(), "visitors")
        return materialize(
            skew_join(interests, visitors, ["visitorid"], "left_semi"), "interests"
        )

    refined_recs = _related_items(
        get_interests(union_all([hot_visitors, initial_recs.filter("is_open")])),
        rules,
        count,
    )
    refined_recs = refined_recs.withColumn(
        "listed", F.count("*").over(Window.partitionBy("visitorid"))
    )
    rule_recs = union_all(
        [initial_recs.filter("NOT is_open"), materialize(refined_recs, "deep-lists")]
    )
    complete_recs = rule_recs.filter(col("listed") == count)
    partial_recs = rule_recs.filter(col("listed") < count)
    fallback_interests = get_interests(
        items_per_visitor.join(
            complete_recs.filter("item_rank = 1"), "visitorid", "left_anti"
        )
    )
    padded_recs = _top_unseen_items(
        [partial_recs, _popular_items(interests, fallback_interests, count)],
        fallback_interests,
        count,
    )
    return union_all([complete_recs, padded_recs]).select(
        "visitorid", "item_rank", "itemid", "score"
    )


def visitor_interests(interactions: DataFrame) -> DataFrame:
    """Compute ``interest`` per visitor and item as the log-scaled sum of event weights."""
    weight = coalesce(*(when(is_event(name), w) for name, w in EVENT_WEIGHTS.items()))
    return interactions.groupBy(VISITOR_ITEM_KEYS).agg(
        log1p(F.sum(weight)).alias("interest")
    )


def item_rules(interactions: DataFrame) -> DataFrame:
    """Build a rule from each item to every ``neighbour`` visited immediately before or after it.

    ``confidence`` is the neighbour's share of the item's transitions, with 1 added to the
    denominator to keep it below 1. ``depth`` ranks an item's rules from 1, most confident first.
    """
    pairs = adjacent_items(interactions)
    order_by = [desc("steps"), "neighbour"]
    hot_items = broadcast(_find_hot_keys(pairs.groupBy("itemid").count(), "itemid"))
    hot_pairs, non_hot_pairs = (
        pairs.join(hot_items, "itemid", how) for how in ("left_semi", "left_anti")
    )
    totals = hot_pairs.groupBy("itemid").agg(F.sum("steps").alias("all_steps"))
    hot_pairs = skew_join(
        with_group_rank(hot_pairs, "itemid", order_by, "depth"), totals, ["itemid"]
    )
    item_window = Window.partitionBy("itemid")
    non_hot_pairs = non_hot_pairs.withColumn(
        "depth", row_number().over(item_window.orderBy(*order_by))
    )
    non_hot_pairs = non_hot_pairs.withColumn(
        "all_steps", F.sum("steps").over(item_window)
    )
    confidence = (col("steps") / (col("all_steps") + 1)).alias("confidence")
    return union_all([hot_pairs, non_hot_pairs]).select(
        "itemid", "neighbour", confidence, "depth"
    )


def _find_hot_keys(key_counts: DataFrame, key: str) -> DataFrame:
    """Return keys whose ``count`` exceeds the hot key threshold, capped to allow broadcasting."""
    hot_keys = materialize(
        key_counts.filter(col("count") > HOT_KEY_THRESHOLD), "hot-keys"
    )
    return hot_keys.orderBy(desc("count"), key).limit(MAX_HOT_KEYS).select(key)


def _initial_recommendations(
    interests: DataFrame, rules: DataFrame, count: int
) -> DataFrame:
    """Recommend from the top rules of each visitor's items; ``listed`` is the count per visitor.

    Each item's rules are joined as one row, so individual candidates are never shuffled. The last
    rule is an upper bound on all unread rules: if it ranks in a visitor's top ``count``, their
    results are flagged ``is_open``. All other results are final.
    """
    max_depth = count + RULE_OVERFETCH_FACTOR + 1
    sorted_rules = sort_array(
        collect_list(struct("depth", "neighbour", "confidence"))
    ).alias("top")
    top_rules = (
        rules.filter(col("depth") <= max_depth).groupBy("itemid").agg(sorted_rules)
    )
    top_rules = top_rules.select("itemid", "top.neighbour", "top.confidence")
    seed_items = skew_join(interests, top_rules, ["itemid"])
    parallelism = interests.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, interests.count() * max_depth // CANDIDATES_PER_TASK
    )

    # Prepend the seed item at depth 0 to mark it as seen.
    item_ids = concat(array("itemid"), coalesce("neighbour", array()))
    score = col("interest") * get("confidence", col("depth") - 1)
    scored = (
        repartition_for_fanout(seed_items, ["visitorid"], num_partitions)
        .select(
            "visitorid",
            "interest",
            "confidence",
            posexplode(item_ids).alias("depth", "itemid"),
        )
        .groupBy(*VISITOR_ITEM_KEYS, (col("depth") == max_depth).alias("unread"))
        .agg(F.max(score).alias("score"), F.min("depth").alias("depth"))
        .filter(col("depth") > 0)
    )
    order_by = [desc("score"), "itemid", "unread"]
    visitor_window = Window.partitionBy("visitorid")
    return top_n_per_group(scored, ["visitorid"], order_by, count, "item_rank").select(
        *VISITOR_ITEM_KEYS,
        "item_rank",
        "score",
        F.max("unread").over(visitor_window).alias("is_open"),
        F.count("*").over(visitor_window).alias("listed"),
    )


def _related_items(interests: DataFrame, rules: DataFrame, count: int) -> DataFrame:
    """Return each visitor's exact top ``count`` items, reading only as many rules as needed.

    A hot item has rules to nearly every other item, so rules are read in rank order. The search
    continues only for visitors whose top ``count`` could still be changed by the next rule.
    """

    def score_candidates(
        seed_items: DataFrame, min_depth: int, max_depth: int
    ) -> DataFrame:
        rules_in_range = rules.filter(col("depth").between(min_depth, max_depth))
        joined = skew_join(seed_items, rules_in_range, ["itemid"], "inner")
        return joined.withColumn("score", col("interest") * col("confidence"))

    final_dfs, candidate_dfs = [], []
    seed_items = seen_items = interests
    min_depth, max_depth = 1, 2 * count
    while True:
        candidates = score_candidates(seed_items, min_depth, max_depth).select(
            "visitorid", "neighbour", "score"
        )
        candidate_dfs.append(candidates.withColumnRenamed("neighbour", "itemid"))
        top_items = materialize(
            _top_unseen_items(candidate_dfs, seen_items, count), "related-items"
        )
        thresholds = top_items.filter(col("item_rank") == count).select(
            "visitorid", struct(-col("score"), "itemid").alias("weakest")
        )
        next_sort_key = struct(-col("score"), col("neighbour").alias("itemid"))
        seed_items = skew_join(
            score_candidates(seed_items, max_depth + 1, max_depth + 1),
            thresholds,
            ["visitorid"],
        )
        seed_items = seed_items.filter(
            isnull("weakest") | (next_sort_key < col("weakest"))
        )
        seed_items = materialize(seed_items.select(interests.columns), "open-interests")
        final_dfs.append(top_items.join(seed_items, "visitorid", "left_anti"))
        if seed_items.isEmpty():
            return union_all(final_dfs)
        candidate_dfs = [top_items.join(seed_items, "visitorid", "left_semi")]
        seen_items = skew_join(
            interests,
            seed_items.select("visitorid").distinct(),
            ["visitorid"],
            "left_semi",
        )
        min_depth, max_depth = max_depth + 1, RULE_DEPTH_FACTOR * max_depth


def _top_unseen_items(
    candidate_dfs: list[DataFrame], interests: DataFrame, count: int
) -> DataFrame:
    """Return each visitor's top ``count`` unseen items, ranked by maximum candidate ``score``."""
    scored = (
        union_all([interests, *candidate_dfs])
        .groupBy(VISITOR_ITEM_KEYS)
        .agg(F.max("score").alias("score"), F.count("interest").alias("seen"))
        .filter(col("seen") == 0)
        .drop("seen")
    )
    return top_n_per_group(
        scored, ["visitorid"], [desc("score"), "itemid"], count, "item_rank"
    )


def _popular_items(
    interests: DataFrame, fallback_interests: DataFrame, count: int
) -> DataFrame:
    """Return enough popular items to give each fallback visitor ``count`` unseen candidates."""
    visitors_per_item = interests.groupBy("itemid").count()
    ranking = with_global_rank(
        visitors_per_item, [desc("count"), "itemid"], "popularity"
    ).drop("count")
    required_counts = fallback_interests.groupBy("visitorid").agg(
        (F.count("*") + count).alias("copies")
    )
    required_ranks = materialize(
        explode_numbered_duplicates(required_counts, "popularity"), "wanted-items"
    )
    key_counts = required_ranks.groupBy("popularity").agg(
        F.count("*").alias("key_rows")
    )
    candidates = salted_join(
        required_ranks, ranking, ["popularity"], key_counts
    ).filter(all_not_null("itemid"))
    return candidates.select(
        *VISITOR_ITEM_KEYS, (1 / col("popularity") - 1).alias("score")
    )
