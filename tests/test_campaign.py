import pytest
from leadrank.plans import planning
from leadrank.sources.scratch import new_scratch_path
from tests.tables import write_table


def simulate_failure(*_):
    raise RuntimeError("stopped")


@pytest.mark.usefixtures("quick_final_model")
def test_no_positive_labels_yields_empty_plan_and_keeps_current_model(
    spark, degenerate_dir, out_dir
):
    assert planning.plan_every_budget(spark, degenerate_dir, out_dir).isEmpty()
    comparison = planning.retrain_from_feed(spark, degenerate_dir, out_dir).collect()
    assert {row.model: row.chosen for row in comparison} == {
        "current": True,
        "retrained": False,
    }
    assert planning.load_selected_model(spark, out_dir).source == "survey"
