"""Column expressions for encoding product grades and mapping probabilities to classes and risk bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from millwright.functions.numbers import as_column, finite_or_null
from millwright.schemas import GRADE_CODES

DANGER_THRESHOLD = 0.5
YELLOW_FROM, RED_FROM = 0.5, 0.75
RISK_BANDS = ("green", "yellow", "red")
PUBLISHED_DECIMALS = 4


def grade_code(
    grade: Column | str = "product_type", default: int | None = None
) -> Column:
    """Encode a grade of exactly L, M or H as an integer, returning ``default`` for any other value.

    Training and serving share this encoding to prevent training-serving skew.
    """
    grade = as_column(grade)
    cases = [when(grade == name, code) for name, code in GRADE_CODES.items()]
    return coalesce(*cases, lit(default).cast("int"))


def predicted_class(probability: Column | str = "probability") -> Column:
    """Return 1 if the probability is strictly greater than 0.5, otherwise 0."""
    return (as_column(probability) > DANGER_THRESHOLD).cast("int")


def prediction_columns(probability: Column | str = "probability") -> dict[str, Column]:
    """Build the prediction, probability and status output columns. The class is computed before rounding."""
    prediction = predicted_class(probability)
    return {
        "prediction": prediction,
        "probability": F.round(probability, PUBLISHED_DECIMALS),
        "status": when(prediction == 1, "Danger").otherwise("Normal"),
    }


def risk_band(probability: Column | str = "probability") -> Column:
    """Map a probability to green, yellow or red, or to null if it is missing or not finite."""
    risk = finite_or_null(probability)
    return (
        when(risk >= RED_FROM, "red")
        .when(risk >= YELLOW_FROM, "yellow")
        .when(risk.isNotNull(), "green")
    )


def status_colour(status: Column | str = "status") -> Column:
    """Map Normal to green, Danger to red and any other status to null."""
    status = as_column(status)
    return when(status == "Normal", "green").when(status == "Danger", "red")
