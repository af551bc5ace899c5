"""Rankings straight from sheet rows against those from the long table."""

import random

from enrichspark.operators.de_table import clean_de_table, unpivot_clusters
from enrichspark.operators.ranking import build_rankings, rank_sheets, sheet_lists
from enrichspark.sources.de_sheets import CLUSTERS, fc_col, p_col

VALUES = [None, float("nan"), float("inf"), 0.0, 1.0, -2.5, 1e-310, 0.03]


def sheet_rows(spark):
    rng = random.Random(8)
    rows = [(sample, f"/{sample}/a.xlsx", 1, i, rng.choice([f"g{i % 40}", f" G{i % 40}\t", None, " "]),
             *[rng.choice(VALUES) for _ in CLUSTERS], *[v if v is None else abs(v) for v in rng.choices(VALUES, k=len(CLUSTERS))])
            for sample in ("s", "t") for i in range(120)]
    columns = ", ".join([*[f"{fc_col(c)} double" for c in CLUSTERS], *[f"{p_col(c)} double" for c in CLUSTERS]])
    return spark.createDataFrame(rows, f"sample string, file_path string, batch_id long, row_idx long, feature_name string, {columns}")


def test_rankings_of_sheets_equal_those_of_the_long_table(spark):
    rows = sheet_rows(spark)
    present = rows.selectExpr("*", *[f"true as present_{c}" for c in CLUSTERS])
    want = build_rankings(clean_de_table(unpivot_clusters(present)))
    got = rank_sheets(rows.union(rows.where("row_idx < 9")))  # copies change nothing
    assert got.columns == want.columns and want.count() > 200
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_sheet_rows_move_once(spark):
    plan = rank_sheets(sheet_rows(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_ranking_needs_no_rows_per_cluster(spark):
    # Rows multiplied by cluster and sorted again are what fills a disk on large tables.
    lists = sheet_lists(sheet_rows(spark))
    plan = lists._jdf.queryExecution().executedPlan().toString()
    assert not any(step in plan for step in ("Generate", "Window", "Aggregate"))
    assert lists.count() == 2 * len(CLUSTERS)
