"""Row checks that name what is wrong instead of failing the job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.operators.features import is_bad


def flag_invalid(df: DataFrame, checked: Sequence[str]) -> DataFrame:
    """Adds ``valid`` and ``bad_columns`` (names of null or NaN columns, in the given order)."""
    bad = F.array_compact(F.array(*[F.when(is_bad(df, c), F.lit(c)) for c in checked]))
    return df.withColumn("bad_columns", bad).withColumn("valid", F.size("bad_columns") == 0)
