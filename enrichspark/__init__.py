"""Gene-set enrichment analysis as Spark DataFrame jobs.

The package turns differential-expression (DE) sheets into ranked gene lists,
scores them against gene-set libraries with pre-ranked enrichment analysis,
estimates significance with reproducible permutations, and builds the
cross-cluster matrices, dendrograms and heatmap tables behind the figures.
Every job works on all samples, clusters and libraries at once: the keys that
a single-sample script would loop over are grouping keys here.

Layout:
  functions/  column expressions (gene names, scores, hashes, paths, keys)
  sources/    parsers of the raw tables and file sinks
  operators/  DataFrame operators (ranking, matching, scoring, significance,
              matrices, clustering, logs, validation)
  plans/      end-to-end jobs, each a function of (spark, tables_dir)
  streaming/  incremental versions of the ingestion and log-status jobs
"""

__all__ = ["session"]
