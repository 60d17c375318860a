"""Forecast error metrics as aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit, sqrt

# Replaces a zero denominator in percentage errors, so any error on a zero-sales day becomes huge.
EPSILON = 2.0**-52


def absolute_error(predicted: str = "prediction", actual: str = "sales") -> Column:
    """Per-row absolute difference between the predicted and actual values."""
    return F.abs(col(actual) - col(predicted))


def percentage_error(predicted: str = "prediction", actual: str = "sales") -> Column:
    """Per-row absolute error as a fraction of the actual value."""
    return absolute_error(predicted, actual) / greatest(F.abs(actual), lit(EPSILON))


def mae(predicted: str = "prediction", actual: str = "sales") -> Column:
    """Mean absolute error."""
    return avg(absolute_error(predicted, actual))


def mape(predicted: str = "prediction", actual: str = "sales") -> Column:
    """Mean absolute percentage error, as a fraction."""
    return avg(percentage_error(predicted, actual))


def rmse(predicted: str = "prediction", actual: str = "sales") -> Column:
    """Root mean squared error."""
    return sqrt(avg(F.pow(absolute_error(predicted, actual), 2)))


def bias(predicted: str = "prediction", actual: str = "sales") -> Column:
    """Mean signed error; positive when the forecast is too high."""
    return avg(col(predicted) - col(actual))
