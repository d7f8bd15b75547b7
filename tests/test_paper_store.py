"""The stored papers: rules that they break, and what a new assembly changes."""

from pyspark.sql import functions as F
from bankwright.plans import assembly
from bankwright.sources.tables import Tables

PAPERS = "name string, requested_problem_count int, time_limit_minutes int, constraint_config_json string"
ITEMS = (
    "name string, order_index int, problem_id string, estimated_solve_minutes double, predicted_difficulty double, "
    "primary_topic string, techniques array<string>"
)


def test_assembly_adds_and_replaces_papers_and_keeps_the_rest(spark, sf_small):
    t = Tables(spark, sf_small)
    old = {r.name: r for r in t.bank_papers.collect()}
    old_ids = {}
    for r in t.bank_paper_items.orderBy("name", "order_index").collect():
        old_ids.setdefault(r.name, []).append(r.problem_id)
    new = {r.name: r for r in assembly.paper_summary(spark, sf_small).where("status = 'assembled'").collect()}
    got = {r.name: r for r in assembly.update_paper_store(spark, sf_small).collect()}
    assert got.keys() == old.keys() | new.keys()
    for name, row in got.items():
        assert row.change == ("kept" if name not in new else "updated" if name in old else "created")
        source = new.get(name, old.get(name))
        assert (row.objective_value, row.source_problem_count) == (source.objective_value, source.source_problem_count)
        assert row.problem_ids == (new[name].problem_ids if name in new else old_ids.get(name, []))
        if name in old:
            assert (row.solver_name, row.created_at) == (old[name].solver_name, old[name].created_at)


def test_stored_paper_by_name(spark, sf_small):
    t = Tables(spark, sf_small)
    name = t.bank_paper_items.first().name
    shown = assembly.paper_detail(spark, sf_small, name).collect()
    stored = t.bank_paper_items.where(F.col("name") == name).orderBy("order_index").collect()
    assert [i.problem_id for i in shown[0]["items"]] == [r.problem_id for r in stored]
    assert assembly.paper_detail(spark, sf_small, "no such paper").collect() == []
    assert assembly.paper_detail(spark, sf_small).count() == 1
