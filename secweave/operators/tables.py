"""Generic table steps shared by the report jobs: fill, select, union, distinct, annotate, rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from secweave.operators.collect import first_seen_lists


def fill_missing(df: DataFrame, score_cols: Sequence[str] = (), text_cols: Sequence[str] = (),
                 text_fill: str = "") -> DataFrame:
    """Missing scores become 0 and missing text becomes ``text_fill`` (``""``, or ``-`` in merged views)."""
    return df.withColumns(
        {**{c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in score_cols},
         **{c: F.coalesce(F.col(c), F.lit(text_fill)) for c in text_cols}}
    )


def report_columns(df: DataFrame, layout: Sequence[tuple[str, str]]) -> DataFrame:
    """Select, rename and order output columns: ``layout`` lists (column, output name) pairs."""
    missing = [c for c, _ in layout if c not in df.columns]
    if missing:
        raise ValueError(f"report layout names absent columns: {missing}")
    return df.select(*[F.col(c).alias(name) for c, name in layout])


def union_scans(*dfs: DataFrame) -> DataFrame:
    """Union by column name; a column absent from some inputs is null in their rows."""
    if not dfs:
        raise ValueError("nothing to union")
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Whole-row distinct over ``cols`` (all columns by default); nulls compare equal."""
    return (df.select(*cols) if cols else df).distinct()


def annotate_group_list(
    df: DataFrame,
    keys: Sequence[str],
    col: str,
    sep: str = ", ",
    order: Column | None = None,
    name: str | None = None,
) -> DataFrame:
    """Write each group's distinct ``col`` values, joined by ``sep``, onto every member row.

    Values are listed in first-seen ``order`` when one is given, else sorted.  The
    list is an aggregate (reduced map-side to one entry per distinct value) joined
    back on the keys, not a window over the whole group.
    """
    name = name or f"{col}_list"
    if order is None:
        lists = df.groupBy(*keys).agg(F.array_join(F.array_sort(F.collect_set(col)), sep).alias(name))
    else:
        lists = first_seen_lists(df, keys, {name: F.col(col)}, order, sep)
    right = lists.select(*[F.col(k).alias(f"_g_{k}") for k in keys], name)
    cond = [F.col(k).eqNullSafe(F.col(f"_g_{k}")) for k in keys]
    return df.join(right, cond, "left").drop(*[f"_g_{k}" for k in keys])


def rank_by_score(df: DataFrame, score: str = "score", title: str = "plugin_name") -> DataFrame:
    """Report order: score descending, then family when the table has one, then title.

    A global sort: Spark samples the keys and range-partitions, so no single task
    sorts the whole table.
    """
    order = [F.desc_nulls_last(score)]
    if "family" in df.columns:
        order.append(F.asc("family"))
    order.append(F.asc(title))
    return df.orderBy(*order)
