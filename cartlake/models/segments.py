"""Segment items by their view, cart and purchase counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, get, lit, log1p

from cartlake.functions.events import COUNTS, count_events
from cartlake.functions.nulls import all_not_null
from cartlake.sources.scratch import materialize


def item_segments(events: DataFrame, num_segments: int = 8, seed: int = 0) -> DataFrame:
    """Return each item's event counts and k-means ``segment``, numbered from 0 (least active).

    Counts are log-scaled for clustering, so a single best seller does not get its own segment.
    """
    event_counts = (
        events.filter(all_not_null("itemid")).groupBy("itemid").agg(*count_events())
    )
    items = materialize(event_counts, "item-counts")
    if items.isEmpty():
        return items.withColumn("segment", lit(0))
    # Do not deduplicate into weighted points. K-means initialisation ignores weights and would
    # place its centroids on the few high-activity items, whose counts are all distinct.
    points = items.withColumn("features", array_to_vector(array(*map(log1p, COUNTS))))
    model = KMeans(k=num_segments, maxIter=100, tol=0.01, seed=seed).fit(points)
    activity = [
        (centroid.sum(), cluster)
        for cluster, centroid in enumerate(model.clusterCenters())
    ]
    cluster_to_segment = lit([sorted(activity).index(level) for level in activity])
    return model.transform(points).select(
        *items.columns, get(cluster_to_segment, "prediction").alias("segment")
    )
