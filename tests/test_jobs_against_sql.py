"""Each job against SQL that states its result, on the sf0.01 tables and on
the small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from enrichspark.plans import enrichment, ingest, stored
from tests.support import assert_close_rows, assert_same_rows

CASES = {
    "load_de_table": (ingest.load_de_table, ingest.LOAD_DE_TABLE_SQL),
    "read_de_workbooks": (ingest.read_de_workbooks, ingest.READ_DE_WORKBOOKS_SQL),
    "sample_from_path": (ingest.sample_from_path, ingest.SAMPLE_FROM_PATH_SQL),
    "unpivot_clusters": (ingest.unpivot_clusters, ingest.UNPIVOT_CLUSTERS_SQL),
    "drop_incomplete": (ingest.drop_incomplete, ingest.DROP_INCOMPLETE_SQL),
    "normalize_gene": (ingest.normalize_gene, ingest.NORMALIZE_GENE_SQL),
    "gene_name_report": (ingest.gene_name_report, ingest.GENE_NAME_REPORT_SQL),
    "duplicate_genes": (ingest.duplicate_genes, ingest.DUPLICATE_GENES_SQL),
    "stale_reloads": (ingest.stale_reloads, ingest.STALE_RELOADS_SQL),
    "build_rankings": (ingest.build_rankings, ingest.BUILD_RANKINGS_SQL),
    "clip_pvalue": (ingest.clip_pvalue, ingest.CLIP_PVALUE_SQL),
    "signed_score": (ingest.signed_score, ingest.SIGNED_SCORE_SQL),
    "jitter_score": (ingest.jitter_score, ingest.JITTER_SCORE_SQL),
    "dedupe_genes": (ingest.dedupe_genes, ingest.DEDUPE_GENES_SQL),
    "top_genes": (ingest.top_genes, ingest.TOP_GENES_SQL),
    "ranking_profile": (ingest.ranking_profile, ingest.RANKING_PROFILE_SQL),
    "validate_workbooks": (ingest.validate_workbooks, ingest.VALIDATE_WORKBOOKS_SQL),
    "read_gmt": (enrichment.read_gmt, enrichment.READ_GMT_SQL),
    "gmt_members": (enrichment.gmt_members, enrichment.GMT_MEMBERS_SQL),
    "validate_gmt": (enrichment.validate_gmt, enrichment.VALIDATE_GMT_SQL),
    "term_key": (enrichment.term_key, enrichment.TERM_KEY_SQL),
    "run_grid": (enrichment.run_grid, enrichment.RUN_GRID_SQL),
    "match_sets": (enrichment.match_sets, enrichment.MATCH_SETS_SQL),
    "filter_set_size": (enrichment.filter_set_size, enrichment.FILTER_SET_SIZE_SQL),
    "set_filter_counts": (enrichment.set_filter_counts, enrichment.SET_FILTER_COUNTS_SQL),
    "unmatched_members": (enrichment.unmatched_members, enrichment.UNMATCHED_MEMBERS_SQL),
    "enrichment_score": (enrichment.enrichment_score, enrichment.ENRICHMENT_SCORE_SQL),
    "leading_edge": (enrichment.leading_edge, enrichment.LEADING_EDGE_SQL),
    "read_reports": (stored.read_reports, stored.READ_REPORTS_SQL),
    "significant_terms": (stored.significant_terms, stored.SIGNIFICANT_TERMS_SQL),
    "nullify_infinite": (stored.nullify_infinite, stored.NULLIFY_INFINITE_SQL),
    "complete_terms": (stored.complete_terms, stored.COMPLETE_TERMS_SQL),
    "clusterable_groups": (stored.clusterable_groups, stored.CLUSTERABLE_GROUPS_SQL),
    "nes_matrix": (stored.nes_matrix, stored.NES_MATRIX_SQL),
    "pvalue_matrix": (stored.pvalue_matrix, stored.PVALUE_MATRIX_SQL),
    "significance_star": (stored.significance_star, stored.SIGNIFICANCE_STAR_SQL),
    "driver_genes": (stored.driver_genes, stored.DRIVER_GENES_SQL),
    "recurrent_terms": (stored.recurrent_terms, stored.RECURRENT_TERMS_SQL),
    "run_log_timings": (stored.run_log_timings, stored.RUN_LOG_TIMINGS_SQL),
    "run_log_set_counts": (stored.run_log_set_counts, stored.RUN_LOG_SET_COUNTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, scale, name):
    job, sql = CASES[name]
    tables = os.path.join(data_dir, scale)
    assert_same_rows(job(spark, tables), tables, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_running_score_matches_sql(spark, data_dir, scale):
    """The running sums are added in different orders by the two engines, so
    they are compared within a tolerance rather than after rounding."""
    tables = os.path.join(data_dir, scale)
    assert_close_rows(enrichment.running_score(spark, tables), tables,
                      enrichment.RUNNING_SCORE_SQL,
                      ["sample", "cluster", "library", "term", "gene"])
