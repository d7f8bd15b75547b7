"""Revisions of a problem's wiki text over all crawls."""

from datetime import datetime

from bankwright.operators import extract


def test_text_that_comes_back_is_a_new_revision(spark):
    texts = [("p", "s"), ("p", "s"), ("", "s"), ("p", ""), ("q", "t"), ("p", "s")]
    rows = [(i, "u", datetime(2024, 1, 1 + i // 2), True, p, s) for i, (p, s) in enumerate(texts)]
    rows += [(9, "v", datetime(2024, 1, 1), True, "p", "s"), (10, "v", datetime(2024, 1, 2), False, "", "")]
    pages = spark.createDataFrame(
        rows[::-1], "page_id long, url string, fetched_at timestamp, has_content boolean, problem_text string, solution_text string"
    )
    got = extract.problem_revisions(pages).orderBy("url", "revision").collect()
    assert [(r.url, r.revision, r.first_seen.day, r.last_seen.day, r.pages, *r[5:]) for r in got] == [
        ("u", 1, 1, 1, 2, False, False, "p", "s"),
        ("u", 2, 2, 2, 1, False, True, "p", ""),
        ("u", 3, 3, 3, 1, True, True, "q", "t"),
        ("u", 4, 3, 3, 1, True, True, "p", "s"),
        ("v", 1, 1, 1, 1, False, False, "p", "s"),
    ]
