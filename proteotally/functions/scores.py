"""Column expressions for filtering hits and comparing weights deterministically."""

from collections.abc import Collection
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftrightunsigned, xxhash64

DEFAULT_TOP_X = 90


def validate_top_x(top_x: float) -> None:
    if not 0 <= top_x <= 100:
        raise ValueError(f"top_x must be between 0 and 100, not {top_x}")


def min_score_ratio(top_x: float) -> Fraction:
    """Return the minimum ratio of a hit's score to its read's best score, as an exact fraction."""
    validate_top_x(top_x)
    return Fraction(str(top_x)) / 100


def is_mapped() -> Column:
    """Check that ``length`` is not -1, the sentinel for unmapped reads. Null counts as mapped."""
    return expr("NOT (length <=> -1)")


def is_valid_hit(columns: Collection[str]) -> Column:
    """Check that a hit has a query, a cluster and a positive score, and is not marked unmapped."""
    has_required_fields = expr(
        "qseqid IS NOT NULL AND sseqid IS NOT NULL AND bitscore IS NOT NULL AND bitscore > 0"
    )
    return (
        has_required_fields & is_mapped()
        if "length" in columns
        else has_required_fields
    )


def is_within_top_x(top_x: float, top_score_col: str = "top_score") -> Column:
    """Check that ``bitscore`` is at least ``top_x`` percent of ``top_score_col``.

    Floating-point division drops hits on the boundary, such as 18.9 against 21.0. Scores are
    therefore scaled to whole millionths and cross-multiplied, which is exact and cheaper than
    decimal arithmetic.
    """
    ratio = min_score_ratio(top_x)
    return expr(
        f"rint(bitscore * 1e6) * {ratio.denominator} >= rint({top_score_col} * 1e6) * {ratio.numerator}"
    )


def round_weight(weight: Column | str) -> Column:
    """Round a weight to 6 decimal places, so summation order cannot affect comparisons."""
    return F.round(weight, 6)


def round_share(share: Column | str) -> Column:
    """Round a share to 9 decimal places, so summation order cannot move it across a threshold."""
    return F.round(share, 9)


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)
