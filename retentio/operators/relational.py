"""Generic relational helpers used by the reports: counts, shares, reshaping, ordering, membership."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.operators.ranking import top_per_group


def count_distinct_by(df: DataFrame, keys, column: str, alias: str | None = None) -> DataFrame:
    """Exact number of distinct non-null ``column`` values per group of ``keys``.

    Spark plans the distinct as a partial aggregation on ``keys + column``
    first, so a hot group is deduplicated map-side.
    """
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(alias or f"{column}_count"))


def value_counts(df: DataFrame, column: str, keep_null: bool = False, by=()) -> DataFrame:
    """Rows per value of ``column`` (within ``by`` groups); nulls are dropped unless ``keep_null``."""
    src = df if keep_null else df.where(F.col(column).isNotNull())
    return src.groupBy(*by, column).agg(F.count(F.lit(1)).alias("count"))


def value_shares(df: DataFrame, column: str, by=()) -> DataFrame:
    """Percent of rows per value of ``column`` within ``by`` groups; nulls are left out of the denominator too."""
    counts = value_counts(df, column, by=by)
    w = Window.partitionBy(*by) if by else None
    total = F.sum("count").over(w) if w is not None else F.sum("count").over(Window.partitionBy(F.lit(0)))
    return counts.withColumn("pct", F.col("count") * F.lit(100.0) / total)


def stack_tables(tables: dict, tag: str = "dimension") -> DataFrame:
    """UNION ALL of same-shaped tables, each tagged with its name in column ``tag``."""
    parts = [df.select(F.lit(name).alias(tag), *df.columns) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def unpivot_long(df: DataFrame, ids, columns, name: str = "attribute", value: str = "value") -> DataFrame:
    """Wide to long: one row per id and listed column, values cast to text first (nulls kept)."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in columns])
    )
    return df.select(*ids, pairs.alias("_p")).select(*ids, f"_p.{name}", f"_p.{value}")


def pivot_wide(df: DataFrame, keys, column: str, values, measure: str, fill=None) -> DataFrame:
    """Long to wide with the column values given up front (no extra pass to discover them)."""
    out = df.groupBy(*keys).pivot(column, list(values)).agg(F.first(measure))
    if fill is not None:
        out = out.fillna(fill, subset=[str(v) for v in values])
    return out


def sort_report(df: DataFrame, keys=(), metric: str | None = None) -> DataFrame:
    """Ascending on ``keys`` with nulls last, or descending on ``metric`` with null as 0 (ties by ``keys``)."""
    order: list[Column] = []
    if metric:
        order.append(F.coalesce(F.col(metric), F.lit(0)).desc())
    order += [F.col(k).asc_nulls_last() for k in keys]
    return df.orderBy(*order)


def first_rows(df: DataFrame, keys, n: int) -> DataFrame:
    """The first ``n`` rows in ``keys`` order (a top-n, planned without a full sort)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)


def top_values(df: DataFrame, column: str, k: int, weight: str | None = None, by=()) -> DataFrame:
    """The ``k`` most frequent non-null values (or largest by summed ``weight``), ties by value."""
    measure = F.sum(weight) if weight else F.count(F.lit(1))
    agg = df.where(F.col(column).isNotNull()).groupBy(*by, column).agg(measure.alias("_m"))
    return top_per_group(agg, list(by), [F.col("_m").desc(), F.col(column).asc()], k).withColumnRenamed(
        "_m", weight or "count"
    )


def keep_members(df: DataFrame, keys: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose key is in ``keys`` (a semi-join; ``df`` columns only)."""
    return df.join(keys.select(*([on] if isinstance(on, str) else on)).distinct(), on, "left_semi")


def filter_cohorts(cells: DataFrame, up_to=None, only=None) -> DataFrame:
    """Cohorts up to an inclusive first-of-month date, or one cohort."""
    def as_date(v):
        return datetime.date.fromisoformat(v) if isinstance(v, str) else v
    out = cells
    if up_to is not None:
        out = out.where(F.col("cohort") <= F.lit(as_date(up_to)))
    if only is not None:
        out = out.where(F.col("cohort") == F.lit(as_date(only)))
    return out


def project_report(df: DataFrame, columns: dict, keep_rest: bool = False) -> DataFrame:
    """Select and rename the listed columns that exist; with ``keep_rest`` they move to the front."""
    present = [(src, dst) for src, dst in columns.items() if src in df.columns]
    cols = [F.col(src).alias(dst) for src, dst in present]
    if keep_rest:
        chosen = {src for src, _ in present}
        cols += [F.col(c) for c in df.columns if c not in chosen]
    return df.select(*cols)


def drop_incomplete(df: DataFrame, required) -> DataFrame:
    """Rows with a value in every ``required`` column."""
    return df.dropna(how="any", subset=list(required))


def filter_frequency(df: DataFrame, token: str = "monthly", exact: bool = False,
                     column: str = "frequency") -> DataFrame:
    """Rows whose billing frequency matches ``token``.

    By default a case-insensitive substring match (``bimonthly`` matches
    ``monthly``); with ``exact`` an exact comparison. Null never matches.
    """
    c = F.col(column)
    cond = (c == F.lit(token)) if exact else F.lower(c).contains(token.lower())
    return df.where(F.coalesce(cond, F.lit(False)))
