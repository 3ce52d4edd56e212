"""City text handling and the city dimension lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulage.functions.guards import broadcast_if_small

#: Code points with the Unicode White_Space property, as a regex class body.
UNICODE_WHITE_SPACE = (
    "\\x{0009}-\\x{000D}\\x{0020}\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)

#: Upper bound on city dimension rows broadcast to every task.
MAX_DIMENSION_ROWS = 100_000


def strip_unicode_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    ws = UNICODE_WHITE_SPACE
    return F.regexp_replace(col, f"^[{ws}]+|[{ws}]+$", "")


def canonical_key(col: Column) -> Column:
    """Lookup key of raw city text: stripped of Unicode white space, upper-cased.

    No accent folding or other normalization: a combining accent stays and
    the text then matches no dimension city.
    """
    return F.upper(strip_unicode_space(col))


def dimension(city_dim: DataFrame) -> DataFrame:
    """The city dimension (city, country), broadcast when it is proven small."""
    return broadcast_if_small(city_dim.select("city", "country"), MAX_DIMENSION_ROWS)


def with_dimension_country(df: DataFrame, city_col: str, city_dim: DataFrame, out: str = "country") -> DataFrame:
    """Left-join the dimension country of the exact city text in ``city_col``."""
    dim = dimension(city_dim).withColumnRenamed("city", "_dim_city").withColumnRenamed("country", out)
    return df.join(dim, F.col(city_col) == F.col("_dim_city"), "left").drop("_dim_city")
