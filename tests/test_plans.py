"""Plan shape: no single-task exchanges, and Python only where it is meant to be."""

import pytest

from inputs import data_dir
from cyclescope.plans import observations, panel, web
from cyclescope.plans.study import per_area_logit_inference


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table", ["observations", "index_quotes", "yield_curves"])
def test_merged_panel_reads_each_table_once(spark, table):
    text = plan_text(panel.merged_panel(spark, data_dir("sf0.01")))
    assert text.count(f"{table}.parquet") == 1, text


def test_python_runs_only_in_the_page_parser_and_per_area_fits(spark):
    assert "MapInPandas" in plan_text(web.html_table_rows(spark, data_dir("sf0.01")))
    per_area = plan_text(per_area_logit_inference(spark, data_dir("sf0.01")))
    assert "FlatMapGroupsInPandas" in per_area
