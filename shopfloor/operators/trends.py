"""Month-over-month trend columns on one-row-per-month figures.

All windows here run over month rows (a few dozen per year), never over fact
rows, so an unpartitioned ordered window is cheap and exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions import ratio2


def lost_sales_ratio(monthly: DataFrame) -> DataFrame:
    """Adds ``lost_ratio``: lost ÷ (completed + pending) to two places.

    NULL terms of the divisor read as 0; NULL when the divisor is not positive
    or nothing was lost.  A plain fraction, not a percentage.
    """
    den = F.coalesce("completed_amount", F.lit(0)) + F.coalesce("pending_amount", F.lit(0))
    return monthly.withColumn(
        "lost_ratio", F.when(den > 0, ratio2(F.col("lost_amount"), den))
    )


def vs_trailing_average(monthly: DataFrame, n: int = 3) -> DataFrame:
    """Adds ``trailing_ratio``: completed sales ÷ mean of the previous ``n`` report months.

    The mean skips NULL amounts and reaches over calendar months without orders
    (it counts report rows, not months).  NULL for the first ``n`` rows and when
    the numerator or mean is NULL or the mean is 0.  Computed exactly as
    ``completed * count / sum``.
    """
    order = Window.orderBy("month")
    frame = order.rowsBetween(-n, -1)
    s = F.sum("completed_amount").over(frame)
    c = F.count("completed_amount").over(frame)
    ratio = F.when((F.row_number().over(order) > n) & (s != 0),
                   ratio2(F.col("completed_amount") * c, s))
    return monthly.withColumn("trailing_ratio", ratio)


def year_to_date(monthly: DataFrame) -> DataFrame:
    """Adds ``ytd_amount``: running completed sales, restarting each calendar year."""
    w = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("ytd_amount", F.sum("completed_amount").over(w))


def year_over_year(monthly: DataFrame) -> DataFrame:
    """Adds last year's figures for the same month and the two ratios.

    The prior month is the row with the same month number one calendar year
    earlier, found with a range frame over the year inside each month number:
    months may be missing, so neither ``lag(12)`` nor date arithmetic on month
    ends would be right.  Needs ``completed_amount`` and ``ytd_amount``.  A ratio
    is NULL unless its divisor is positive.
    """
    year_before = Window.partitionBy(F.month("month")).orderBy(F.year("month")).rangeBetween(-1, -1)
    prior = monthly.withColumn("prior_year_amount", F.max("completed_amount").over(year_before)) \
        .withColumn("prior_ytd_amount", F.max("ytd_amount").over(year_before))
    return (
        prior.withColumn("yoy_ratio", F.when(F.col("prior_year_amount") > 0,
                                             ratio2(F.col("completed_amount"), F.col("prior_year_amount"))))
        .withColumn("ytd_ratio", F.when(F.col("prior_ytd_amount") > 0,
                                        ratio2(F.col("ytd_amount"), F.col("prior_ytd_amount"))))
    )
