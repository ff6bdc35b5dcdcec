"""Null checks."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull


def all_not_null(*columns: Column | str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return reduce(and_, map(isnotnull, columns))
