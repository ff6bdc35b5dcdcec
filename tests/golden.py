"""A small golden dataset with hand-computed expected item fact rows."""

from pathlib import Path

from cartlake.sources.datasets import CATS, EVENTS, PROPS
from tests.support import millis, write_csv

GOLDEN_CATS = [(1, None), (10, 1), (11, 10), (12, 1), (12, 10)]

GOLDEN_PROPS = [
    # The latest date is determined per property.
    (millis(), 1, "categoryid", "10"),
    (millis(days=1), 1, "categoryid", "11"),
    (millis(), 1, "available", "1"),
    (millis(days=2), 1, "colour", "red"),
    # Rows one millisecond apart across midnight have different dates, so they do not tie.
    (millis(), 2, "categoryid", "1"),
    (millis(days=1) - 1, 2, "available", "1"),
    (millis(days=1), 2, "available", "0"),
    # Same-day ties fan out to one row per combination.
    (millis(), 3, "categoryid", "10"),
    (millis(3600), 3, "categoryid", "11"),
    (millis(), 3, "available", "0"),
    (millis(3600), 3, "available", "1"),
    # Items missing either property are excluded.
    (millis(), 4, "categoryid", "10"),
    (millis(), 5, "available", "1"),
    # Items with malformed or null values are kept, with no fallback to an older value.
    (millis(), 6, "categoryid", "10"),
    (millis(days=1), 6, "categoryid", "junk"),
    (millis(), 6, "available", None),
    # Decimals are truncated, and an unknown category has a null parent.
    (millis(), 7, "categoryid", "99.7"),
    (millis(), 7, "available", "1"),
    # A row with a null timestamp is never the latest.
    (None, 8, "categoryid", "10"),
    (millis(), 8, "available", "1"),
    # A duplicate category id or property row duplicates the item's output row.
    (millis(), 9, "categoryid", "12"),
    (millis(), 9, "available", "1"),
    (millis(), 10, "categoryid", "10"),
    (millis(), 10, "available", "1"),
    (millis(), 10, "available", "1"),
    (millis(), None, "categoryid", "10"),
    (millis(), None, "available", "1"),
]

GOLDEN_EVENTS = [
    (millis(0.999), 100, "view", 1, None),
    (millis(0.999), 100, "view", 1, None),
    (None, 101, "view", 1, None),
    (millis(60), 100, "addtocart", 1, None),
    (millis(120), 100, "transaction", 1, 500),
    (millis(121), 100, "transaction", 1, 500),
    (millis(), 101, "View", 2, None),
    (millis(), 101, None, 2, None),
    (millis(), 102, "view", 3, None),
    (millis(), 102, "view", 4, None),
    (millis(), 103, "transaction", 7, 501),
    (millis(), 104, "view", 404, None),
    (millis(), 104, "view", None, None),
]

GOLDEN_ITEMS = [
    (1, 11, 10, 3, 1, 2, 1),
    (2, 1, None, 0, 0, 0, 0),
    (3, 10, 1, 1, 0, 0, 0),
    (3, 10, 1, 1, 0, 0, 1),
    (3, 11, 10, 1, 0, 0, 0),
    (3, 11, 10, 1, 0, 0, 1),
    (6, None, None, 0, 0, 0, None),
    (7, 99, None, 0, 0, 1, 1),
    (9, 12, 1, 0, 0, 0, 1),
    (9, 12, 10, 0, 0, 0, 1),
    (10, 10, 1, 0, 0, 0, 1),
    (10, 10, 1, 0, 0, 0, 1),
]


def write_golden_source(root: Path) -> str:
    """Write the golden dataset's three CSV folders and return their root path."""
    for dataset, rows in (
        (CATS, GOLDEN_CATS),
        (EVENTS, GOLDEN_EVENTS),
        (PROPS, GOLDEN_PROPS),
    ):
        write_csv(root / dataset.name / "a.csv", dataset, rows[::2])
        write_csv(root / dataset.name / "b.csv", dataset, rows[1::2])
    return str(root)
