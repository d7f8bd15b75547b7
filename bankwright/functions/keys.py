"""Naming rules for contests, problems and their wiki pages.

A contest is (year, contest type).  Its key is ``<year>_<type>``, except the
five AMC contests of 2021, which ran in the fall and are keyed
``2021_Fall_<type>`` with variant ``FALL``.  A problem's key is
``<contest_key>_P<n>`` and its page title ``<contest_key>_Problems/Problem_<n>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contest types whose 2021 edition is keyed as the fall contest.
FALL_2021_TYPES = ("AMC_8", "AMC_10A", "AMC_10B", "AMC_12A", "AMC_12B")

# Base address of the wiki the pages come from; callers may pass another.
WIKI_BASE_URL = "https://wiki.example.org/index.php/"

# A page URL: <base>/index.php/<contest_key>_Problems/Problem_<n>.
_URL_TITLE = r"^.*/index\.php/(.+)_Problems/Problem_([0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_fall_2021(year, contest_type) -> Column:
    return (_col(year) == 2021) & _col(contest_type).isin(*FALL_2021_TYPES)


def contest_key(year, contest_type) -> Column:
    """``<year>_<type>``, or ``2021_Fall_<type>`` for the 2021 fall AMC contests."""
    year, contest_type = _col(year), _col(contest_type)
    return F.when(is_fall_2021(year, contest_type), F.concat(F.lit("2021_Fall_"), contest_type)).otherwise(
        F.concat(year.cast("string"), F.lit("_"), contest_type)
    )


def contest_variant(year, contest_type) -> Column:
    """``FALL`` for the 2021 fall AMC contests, else NULL."""
    return F.when(is_fall_2021(year, contest_type), F.lit("FALL")).otherwise(F.lit(None).cast("string"))


def page_title(ckey, problem_number) -> Column:
    return F.concat(_col(ckey), F.lit("_Problems/Problem_"), _col(problem_number).cast("string"))


def problem_url(ckey, problem_number, base_url: str = WIKI_BASE_URL) -> Column:
    return F.concat(F.lit(base_url), page_title(ckey, problem_number))


def problem_key(ckey, problem_number) -> Column:
    return F.concat(_col(ckey), F.lit("_P"), _col(problem_number).cast("string"))


def url_contest_key(url) -> Column:
    """The contest key in a page URL, or NULL when the URL is not a problem page."""
    return F.nullif(F.regexp_extract(_col(url), _URL_TITLE, 1), F.lit(""))


def url_problem_number(url) -> Column:
    """The problem number in a page URL, or NULL."""
    return F.nullif(F.regexp_extract(_col(url), _URL_TITLE, 2), F.lit("")).try_cast("int")


def url_problem_key(url) -> Column:
    """``<contest_key>_P<n>`` of a page URL, or NULL."""
    url = _col(url)
    return F.when(
        F.regexp_like(url, F.lit(_URL_TITLE)),
        F.concat(F.regexp_extract(url, _URL_TITLE, 1), F.lit("_P"), F.regexp_extract(url, _URL_TITLE, 2)),
    )
