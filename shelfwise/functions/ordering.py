"""Sort keys that make every ranking and split reproducible."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compare scores to nine decimal places so floating-point summation order cannot affect ranks.
SCORE_SCALE = 1e9
# Scores within this margin of the lowest top-k score may still tie with it.
TIE_MARGIN = 2 / SCORE_SCALE
DEFAULT_SEED = 42


def order_by_score_desc(score_col: str, tie_breaker: str) -> list[Column]:
    """Return sort keys for rounded score descending, then `tie_breaker` ascending."""
    return [
        F.rint(F.col(score_col) * SCORE_SCALE).cast("long").desc(),
        F.asc(tie_breaker),
    ]


def order_by_views_desc() -> list[Column]:
    """Return sort keys for `views` descending, then `article_id` ascending."""
    return [F.desc("views"), F.asc("article_id")]


def seeded_hash(seed: int, *columns: str) -> Column:
    """Return a deterministic, pseudorandom MD5 hex digest of the seed and the given columns."""
    return F.md5(
        F.concat_ws(":", F.lit(str(seed)), *(F.col(c).cast("string") for c in columns))
    )
