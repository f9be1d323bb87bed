"""Period totals and running balances over a date spine."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    isnotnull,
    lit,
    when,
)

from trunkline.operators.rows import union_all


def period_totals(
    df: DataFrame,
    key: str,
    period_col: str,
    date_spine: Column,
    amount_cols: Sequence[str],
) -> DataFrame:
    """Sum amounts for every key in `df` and every date in the array `date_spine`, filling gaps with zero.

    Each amount also gets a running total `<amount>_to_date`, which includes rows dated before the spine. Rows
    dated after it, or with a null date, contribute only their key. Each window partition holds one spine.
    """
    first_date = array_min(date_spine)
    last_date = array_max(date_spine)
    clamped_period = when(
        col(period_col) <= last_date, greatest(period_col, date_sub(first_date, 1))
    )
    sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in amount_cols]
    observed_totals = df.groupBy(key, clamped_period.alias(period_col)).agg(*sum_exprs)
    spine_rows = df.select(key).distinct().withColumn(period_col, explode(date_spine))
    cumulative_window = Window.partitionBy(key).orderBy(period_col)
    return (
        union_all([observed_totals.filter(isnotnull(period_col)), spine_rows])
        .groupBy(key, period_col)
        .agg(*sum_exprs)
        .withColumns(
            {
                f"{name}_to_date": F.sum(name).over(cumulative_window)
                for name in amount_cols
            }
        )
        .filter(col(period_col) >= first_date)
    )
