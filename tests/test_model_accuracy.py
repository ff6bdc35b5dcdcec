"""Test that the models outperform simple baselines on held-out weeks."""

import numpy as np
import pandas as pd
import pytest

from cartlake.crosscheck import expand_fragments
from cartlake.models import embeddings, queries
from cartlake.models.common import events_before
from cartlake.sources.exports import Exports
from tests.support import run_sql


@pytest.fixture(params=["shop_exports", "large_shop_exports"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def query_ground_truth(sql: str, folder: str) -> pd.DataFrame:
    return run_sql(expand_fragments(f"WITH $lake {sql}"), folder).to_pandas()


def compute_roc_auc(probabilities: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = probabilities.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_item_sale_model_beats_constant_baseline(spark, folder):
    scores = (
        queries.item_sale_model(spark, folder)
        .toPandas()
        .set_index("itemid")
        .sort_index()
    )
    labels = query_ground_truth(
        """
        SELECT itemid, count(*) FILTER (
          WHERE event = 'transaction' AND date BETWEEN '2024-04-22' AND '2024-05-05') > 0 AS sold
        FROM lake_events WHERE itemid IS NOT NULL
        GROUP BY itemid HAVING min(date) < '2024-04-22' ORDER BY itemid
        """,
        folder,
    )
    assert scores.sold.equals(labels.set_index("itemid").sold)
    assert scores.probability.between(0, 1).all()
    assert compute_roc_auc(scores.probability, scores.sold) >= 0.65
    assert ((scores.probability - scores.sold) ** 2).mean() < scores.sold.var(ddof=0)


def test_cart_conversion_model_meets_auc_and_calibration_thresholds(spark, folder):
    scores = queries.cart_conversion_model(spark, folder).toPandas()
    scores = scores.sort_values(["visitorid", "itemid", "carted_at"], ignore_index=True)
    labels = query_ground_truth(
        """
        SELECT DISTINCT visitorid, itemid, ts AS carted_at, EXISTS (
          SELECT 1 FROM lake_events p
          WHERE p.event = 'transaction' AND p.visitorid = c.visitorid AND p.itemid = c.itemid
            AND epoch(p.ts) - epoch(c.ts) BETWEEN 0 AND 604800) AS bought
        FROM lake_events c
        WHERE event = 'addtocart' AND visitorid IS NOT NULL AND itemid IS NOT NULL
          AND date BETWEEN '2024-04-01' AND '2024-04-28'
        ORDER BY ALL
        """,
        folder,
    )
    pd.testing.assert_frame_equal(scores[labels.columns], labels, check_dtype=False)
    assert compute_roc_auc(scores.probability, scores.bought) >= 0.6
    assert abs(scores.probability.mean() - scores.bought.mean()) <= 0.1


def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    forecast = queries.forecast_category_views(spark, folder).toPandas()
    views = query_ground_truth(
        """
        , categories AS (
          SELECT itemid, first(number ORDER BY date DESC) AS categoryid FROM daily_props
          WHERE property = 'categoryid' AND date < '2024-04-22' GROUP BY itemid)
        SELECT categoryid, date - DATE '2024-04-22' AS offset, count(*) AS views
        FROM lake_events JOIN categories USING (itemid)
        WHERE event = 'view' AND categoryid IS NOT NULL AND date IS NOT NULL GROUP BY ALL
        """,
        folder,
    )
    actuals = views.set_index(["categoryid", "offset"]).views.to_dict()
    forecast_keys = [
        (c, (day - queries.CUTOFF).days)
        for c, day in zip(forecast.categoryid, forecast.day)
    ]
    train_categories = {category for category, offset in actuals if offset < 0}
    assert sorted(forecast_keys) == [
        (c, offset) for c in sorted(train_categories) for offset in range(14)
    ]
    assert list(forecast.actual_views) == [actuals.get(key, 0) for key in forecast_keys]
    assert forecast.forecast.between(0, np.inf, inclusive="left").all()
    baseline = np.array(
        [
            actuals.get((category, offset % 7 - 7), 0)
            for category, offset in forecast_keys
        ]
    )
    error = (forecast.forecast - forecast.actual_views).abs().sum()
    assert error < (baseline - forecast.actual_views).abs().sum()


def test_category_predictions_meet_accuracy_threshold(spark, folder):
    predictions = queries.predict_item_category(spark, folder).toPandas()
    items = query_ground_truth(
        """
        SELECT itemid, categoryid,
          (categoryid IS NOT NULL AND min(date) < '2024-02-01') IS TRUE AS teaches
        FROM lake_props LEFT JOIN item_categories USING (itemid)
        WHERE itemid IS NOT NULL GROUP BY itemid, categoryid
        """,
        folder,
    )
    assert sorted(predictions.itemid) == sorted(items.itemid[~items.teaches])
    assert predictions.predicted_category.isin(items.categoryid[items.teaches]).all()
    labelled = predictions.dropna()
    assert (labelled.predicted_category == labelled.known_category).mean() >= 0.35


def test_recommendation_hit_rate_and_coverage_against_popularity_baseline(
    spark, folder
):
    recommendations = (
        queries.recommend_items(spark, folder).toPandas().sort_values("item_rank")
    )
    interactions = query_ground_truth(
        """
        SELECT visitorid, itemid, min(date) < '2024-04-22' AS in_history FROM lake_events
        WHERE event IN ('view', 'addtocart', 'transaction')
          AND visitorid IS NOT NULL AND itemid IS NOT NULL AND date IS NOT NULL
        GROUP BY ALL
        """,
        folder,
    )
    history = (
        interactions[interactions.in_history]
        .groupby("visitorid")
        .itemid.agg(set)
        .to_dict()
    )
    holdout = (
        interactions[~interactions.in_history]
        .groupby("visitorid")
        .itemid.agg(set)
        .to_dict()
    )
    model_recs = recommendations.groupby("visitorid").itemid.agg(set).to_dict()
    assert model_recs.keys() == history.keys()
    assert all(
        len(items - history[visitor]) == 10 for visitor, items in model_recs.items()
    )
    expected_ranks = recommendations.groupby("visitorid").cumcount() + 1
    assert expected_ranks.equals(recommendations.item_rank.astype(int))
    assert (recommendations.groupby("visitorid").score.diff().dropna() <= 0).all()

    visitor_counts = (
        interactions[interactions.in_history].itemid.value_counts().sort_index()
    )
    popular_items = list(
        visitor_counts.sort_values(ascending=False, kind="stable").index
    )
    eval_visitors = history.keys() & holdout.keys()
    baseline_recs = {
        v: set(
            [i for i in popular_items[: len(history[v]) + 10] if i not in history[v]][
                :10
            ]
        )
        for v in eval_visitors
    }

    def count_hits(recs: dict) -> int:
        return sum(bool(recs[visitor] & holdout[visitor]) for visitor in eval_visitors)

    def count_distinct_items(recs: dict) -> int:
        return len(set().union(*(recs[visitor] for visitor in eval_visitors)))

    assert count_hits(model_recs) >= count_hits(baseline_recs) / 2
    assert count_distinct_items(model_recs) >= 2 * count_distinct_items(baseline_recs)


def test_segments_are_compact_and_ordered_by_activity(spark, folder):
    items = queries.item_segments(spark, folder).toPandas()
    features = np.log1p(items[["views", "added_to_cart", "purchased"]])
    centroids = features.groupby(items.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(items)), items.segment]
    assert list(centroids.index) == list(range(8))
    assert centroids.sum(axis=1).is_monotonic_increasing
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.2 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_embedding_nearest_neighbours_share_category_above_chance(spark, folder):
    items = queries.item_embeddings(spark, folder).toPandas()
    items = items.merge(
        query_ground_truth("SELECT * FROM item_categories", folder).dropna()
    )
    vectors = np.stack(items.embedding)
    categories = items.categoryid.to_numpy()
    similarity = vectors @ vectors.T
    np.fill_diagonal(similarity, -1)
    chance_match_rate = (items.categoryid.value_counts(normalize=True) ** 2).sum()
    assert (
        categories[similarity.argmax(axis=1)] == categories
    ).mean() >= 10 * chance_match_rate


def test_embeddings_rank_holdout_transitions_above_shuffled_pairs(spark, folder):
    history = events_before(Exports(spark, folder).events, queries.CUTOFF)
    vectors = (
        embeddings.item_embeddings(history).toPandas().set_index("itemid").embedding
    )
    transitions = query_ground_truth(
        """
        SELECT DISTINCT itemid, lead(itemid) OVER (PARTITION BY visitorid, date ORDER BY ts) AS next
        FROM lake_events
        WHERE event = 'view' AND date >= '2024-04-22' AND visitorid IS NOT NULL
        QUALIFY itemid <> next ORDER BY ALL
        """,
        folder,
    )
    transitions = transitions[
        transitions.itemid.isin(vectors.index) & transitions.next.isin(vectors.index)
    ]
    anchors, positives = (
        np.stack(vectors[transitions[column]]) for column in ("itemid", "next")
    )
    negatives = np.random.default_rng(0).permutation(positives)
    assert np.linalg.norm(anchors, axis=1) == pytest.approx(1, abs=1e-5)
    assert (
        (anchors * positives).sum(axis=1) > (anchors * negatives).sum(axis=1)
    ).mean() >= 0.65
