"""What the ingestion jobs write beside their results, read back."""

import pytest

from enrichspark import session
from enrichspark.operators import de_table
from enrichspark.operators.sets import ranking_partitions
from enrichspark.operators.significance import fdr_qvalues, fwer_pvalues
from enrichspark.plans import ingest


def test_de_table_and_quarantine(spark, sf0001, tmp_path):
    table = ingest.load_de_table(spark, sf0001, str(tmp_path))
    long = de_table.long_de_rows(spark.read.parquet(f"{sf0001}/de_sheets.parquet"))
    dropped = spark.read.parquet(str(tmp_path / "quarantine"))
    assert (tmp_path / "de_table").is_dir() and any(p.name.startswith("sample=") for p in (tmp_path / "de_table").iterdir())
    assert table.count() + dropped.count() == long.count() and dropped.count() > 0
    assert {r.reason for r in dropped.select("reason").distinct().collect()} <= {
        "null name", "missing fold change", "missing p", "blank name"}


def test_sets_without_a_score_keep_their_row(spark):
    schema = "rid bigint, lid bigint, sid bigint, perm int, es double, nes double, pval double"
    nes = spark.createDataFrame([(1, 1, 1, 0, .5, 1.2, .1), (1, 1, 2, 0, 0., None, None), (1, 1, 1, 1, .4, 1.0, None)], schema)
    for statistic in (fdr_qvalues, fwer_pvalues):
        rows = {r.sid: r[-1] for r in statistic(nes).collect()}
        assert set(rows) == {1, 2} and rows[2] is None and rows[1] is not None


def test_partitions_grow_with_the_rankings():
    assert ranking_partitions(2_000_000) == 1000 * ranking_partitions(2_000)


def test_a_cluster_needs_a_shared_checkpoint_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()

        class conf:
            get = staticmethod(lambda key, default: default)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Session())
