"""Time series of counts that are already aggregated by day, month or year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIOD_STEPS = {"jour": "INTERVAL 1 DAY", "mois": "INTERVAL 1 MONTH", "annee": "1"}


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate as a scalar subquery for use in other DataFrames."""
    return df.select(agg_expr).scalar()


def explode_periods(
    df: DataFrame, period: str, first: Column, last: Column
) -> DataFrame:
    """Explode each row into one per ``jour``, ``mois`` or ``annee`` from ``first`` to ``last``."""
    start = F.col("first_period")
    end = F.col("last_period")
    periods = F.when(start <= end, F.sequence(start, end, F.expr(PERIOD_STEPS[period])))
    return (
        df.withColumns({"first_period": first, "last_period": last})
        .withColumn(period, F.explode(periods))
        .drop("first_period", "last_period")
    )


def fill_series(
    counts: DataFrame, languages: DataFrame, period: str, first: Column, last: Column
) -> DataFrame:
    """Return ``nombre_questions`` per language for every period in a range, filling gaps with 0."""
    return (
        explode_periods(languages, period, first, last)
        .join(counts, ["langage", period], "left")
        .fillna(0, ["nombre_questions"])
    )


def explode_range(first: int, last: int) -> Column:
    """Return a generator column with one row per integer from ``first`` to ``last``, inclusive."""
    return F.explode(F.sequence(F.lit(first), F.lit(last)))
