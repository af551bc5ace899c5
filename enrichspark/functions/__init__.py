"""Column expressions: pure, JVM-side, usable in any select or filter."""

from enrichspark.functions.genes import normalize_gene, strip_unicode_space
from enrichspark.functions.paths import run_folder_parts, sample_from_path
from enrichspark.functions.scores import (
    clip_pvalue,
    finite_or_null,
    jitter_noise,
    perm_order_key,
    significance_star,
    signed_score,
)
from enrichspark.functions.terms import term_key, term_key_hashed

__all__ = [
    "clip_pvalue",
    "finite_or_null",
    "jitter_noise",
    "normalize_gene",
    "perm_order_key",
    "run_folder_parts",
    "sample_from_path",
    "significance_star",
    "signed_score",
    "strip_unicode_space",
    "term_key",
    "term_key_hashed",
]
