"""Named queries for the category tree. Each reads from an export folder."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.categories import rollups, tree
from cartlake.sources.datasets import CATS
from cartlake.sources.exports import Exports


def category_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Return every category-ancestor pair with the distance between them."""
    return tree.get_ancestors(Exports(spark, folder).cats)


def validate_category_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicates, multiple or unknown parents, cycles and disconnected branches."""
    return tree.find_tree_problems(Exports(spark, folder).cats)


def category_activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up activity and conversion rate by category, by parent category and overall."""
    exports = Exports(spark, folder)
    return rollups.build_activity_rollup(exports.cats, exports.events, exports.props)


def category_subtree_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate activity and distinct buyers for each category, including its descendants."""
    exports = Exports(spark, folder)
    return rollups.aggregate_subtree_activity(
        exports.cats, exports.events, exports.props
    )


def item_category_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's full category path and top-level category."""
    exports = Exports(spark, folder)
    return rollups.build_item_paths(exports.cats, exports.props)
