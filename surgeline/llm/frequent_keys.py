"""Joins to a table with one row for each key, when a few keys may hold a large part of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it holds at least this part of all rows, so there are at most 1,000 such keys.
FREQUENT_PART = 1000


def join_groups(rows: DataFrame, groups: DataFrame, on: Sequence[str], size: str) -> DataFrame:
    """``rows`` inner joined to ``groups``, which has one row for each value of ``on``.

    ``size`` is the column of ``groups`` that counts the rows of each key. The rows of frequent keys
    stay where they are and meet their group by broadcast; all others are shuffled by key, and no
    key among them is large. Both tables are read twice, so they should be stored ones.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    frequent = F.col(size) * FREQUENT_PART >= total
    few = F.broadcast(groups.where(frequent))
    rest = rows.join(few, list(on), "left_anti")
    return rows.join(few, list(on)).unionByName(rest.join(groups.where(~frequent), list(on)))
