"""Scalar score expressions of the ranking and significance steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default seed of the jitter and of the permutations.
DEFAULT_SEED = 42
#: Default half-width of the tie-breaking jitter.
DEFAULT_EPS = 1e-6
#: Smallest adjusted p kept before the logarithm.
P_FLOOR = 1e-300
#: 2**52: thirteen hex digits of a hash read as an integer, scaled to [0, 1).
_TWO_52 = float(2 ** 52)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clip_pvalue(col: Column | str, floor: float = P_FLOOR) -> Column:
    """Floor p at ``floor`` (0 and subnormals included); no upper clip.

    ``greatest`` is not used because it would turn a missing p into the
    floor, i.e. into the strongest possible score.
    """
    p = _c(col)
    return F.when(p < F.lit(floor), F.lit(floor)).otherwise(p)


def signed_score(log2fc: Column | str, padj: Column | str,
                 floor: float = P_FLOOR) -> Column:
    """``-log10(floored p) * sign(log2fc)``; the fold-change size is ignored.

    The sign of +-inf is +-1 and of 0 is 0.  Adding 0.0 turns -0.0 into 0.0.
    """
    return -F.log10(clip_pvalue(padj, floor)) * F.signum(_c(log2fc)) + F.lit(0.0)


def jitter_noise(gene: Column | str, seed: int = DEFAULT_SEED,
                 eps: float = DEFAULT_EPS) -> Column:
    """Reproducible noise in (-eps, eps) fixed by the gene name alone.

    u is the first 13 hex digits of md5('<seed>|<gene>') read as an integer
    and divided by 2^52, and the noise is (2u - 1) * eps.  It depends on the
    gene only, never on partitioning, sample or cluster.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}|"), _c(gene)))
    u = F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint").cast("double") / F.lit(_TWO_52)
    return (F.lit(2.0) * u - F.lit(1.0)) * F.lit(eps)


def perm_order_key(perm: Column | str, gene: Column | str,
                   seed: int = DEFAULT_SEED) -> Column:
    """Sort key of a gene in one permutation: md5('<seed>|<perm>|<gene>') hex."""
    return F.md5(F.concat(F.lit(f"{seed}|"), _c(perm).cast("string"), F.lit("|"), _c(gene)))


def finite_or_null(col: Column | str) -> Column:
    """The value when finite, else null (+-inf and NaN become missing)."""
    x = _c(col)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def significance_star(pval: Column | str, alpha: float = 0.05) -> Column:
    """'*' when p < alpha, else '' (also for null, NaN and exactly alpha)."""
    p = _c(pval)
    return F.when(~F.isnan(p) & (p < F.lit(alpha)), F.lit("*")).otherwise(F.lit(""))
