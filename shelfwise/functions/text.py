"""Column expressions for article titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a run of two or more letters, numbers or underscores, in any script.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Prefix of the fallback title for articles that have no title in any view.
PLACEHOLDER_PREFIX = "Article "


def extract_terms(title: Column | str) -> Column:
    """Tokenize a full title into lowercase terms, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(title), F.lit(TERM_PATTERN), 0)


def placeholder_title(article_id: Column | str = "article_id") -> Column:
    """Return an article's placeholder title, or null if the id is null."""
    return F.concat(F.lit(PLACEHOLDER_PREFIX), article_id)
