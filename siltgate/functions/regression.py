"""Least-squares linear regression on integer columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide


def fit_integer_regression(x: Column, y: Column) -> tuple[Column, Column]:
    """Return aggregate expressions for the slope and intercept.

    Arithmetic is exact until the final division. ``regr_intercept`` uses doubles and loses
    precision on a small intercept when the values are large.
    """
    x = x.cast("decimal(19,0)")
    y = y.cast("decimal(19,0)")
    n_points = count(x)
    sum_x = F.sum(x)
    sum_y = F.sum(y)
    sum_xx, sum_xy = F.sum(x * x), F.sum(x * y)
    denominator = (n_points * sum_xx - sum_x * sum_x).cast("double")
    slope = try_divide((n_points * sum_xy - sum_x * sum_y).cast("double"), denominator)
    intercept = try_divide(
        (sum_y * sum_xx - sum_x * sum_xy).cast("double"), denominator
    )
    return slope, intercept
