"""The settings that Python stages get from the session."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from bankwright.session import ARROW_BATCH, ship_package


def test_batches_for_python_are_cut_by_size(spark):
    session = spark.newSession()
    ship_package(session)

    def sizes(batches):
        yield pa.RecordBatch.from_pydict({"size": [batch.nbytes for batch in batches]})

    texts = session.range(0, 30, 1, 1).select(F.repeat(F.lit("a"), 1_000_000).alias("text"))
    found = [r.size for r in texts.mapInArrow(sizes, "size long").collect()]
    assert sum(found) > 30_000_000
    assert max(found) < 10_000_000


def test_a_bound_of_the_session_stays(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH, "1000000b")
    ship_package(session)
    assert session.conf.get(ARROW_BATCH) == "1000000b"
