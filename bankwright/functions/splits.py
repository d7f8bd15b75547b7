"""Year-based training splits."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TRAIN_END_YEAR = 2020
DEFAULT_VALIDATION_YEARS = (2021, 2022)
DEFAULT_TEST_YEARS = (2023, 2024)
SPLIT_ORDER = ("train", "validation", "test", "holdout")


def assign_split(
    year,
    train_end_year: int = DEFAULT_TRAIN_END_YEAR,
    validation_years: Iterable[int] | None = None,
    test_years: Iterable[int] | None = None,
) -> Column:
    """First match wins: validation year, test year, ``year <= train_end_year``, else holdout.

    An empty or missing year set means its default.
    """
    validation = list(validation_years or ()) or list(DEFAULT_VALIDATION_YEARS)
    test = list(test_years or ()) or list(DEFAULT_TEST_YEARS)
    y = F.col(year) if isinstance(year, str) else year
    return (
        F.when(y.isin(*validation), F.lit("validation"))
        .when(y.isin(*test), F.lit("test"))
        .when(y <= train_end_year, F.lit("train"))
        .otherwise(F.lit("holdout"))
    )


def split_version(train_end_year: int, validation_years: Iterable[int], test_years: Iterable[int]) -> str:
    """The textual split description stored with a model run."""
    v = ",".join(str(y) for y in validation_years)
    t = ",".join(str(y) for y in test_years)
    return f"train_end_year={train_end_year};validation_years={v};test_years={t}"
