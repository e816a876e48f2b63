"""Feature preparation for the star/galaxy classifier.

* features are the ``int`` and ``double`` columns of the labelled table in table order, the label
  and key excluded (``bigint``, ``float``, decimal and string columns are never features);
* eligible rows have a label and no null or NaN feature; the sentinel -9999 is an ordinary value;
* preparation is label indexing (most frequent label first, ties in byte order), assembling the
  features into a vector, and dividing each by its sample standard deviation (no centring);
* the keyed split puts a row on the test side when the first 8 hex digits of
  ``md5("<seed>:<key>")``, read as an unsigned integer over 2^32, are at least ``1 - test_share``;
  unlike ``randomSplit`` it depends neither on partitioning nor on row order.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABEL = "type"
KEY = "obj_id"
INDEXED_LABEL = "indexed_label"
FEATURES = "features"
SCALED = "scaled_features"

_FEATURE_TYPES = {"int": T.IntegerType, "double": T.DoubleType}


def numeric_columns(
    schema: T.StructType, types: Iterable[str] = ("int", "double"), exclude: Iterable[str] = (LABEL, KEY)
) -> list[tuple[str, str]]:
    """(column, type) of the feature columns, in table order."""
    wanted = tuple(_FEATURE_TYPES[t] for t in types)
    skip = set(exclude)
    return [
        (f.name, f.dataType.simpleString())
        for f in schema.fields
        if isinstance(f.dataType, wanted) and f.name not in skip
    ]


def feature_names(schema: T.StructType, label: str = LABEL) -> list[str]:
    """Names of the feature columns of a labelled table, in table order."""
    return [name for name, _ in numeric_columns(schema, exclude=(label, KEY))]


def is_bad(df: DataFrame, column: str) -> Column:
    """Null, or NaN for floating-point columns."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def eligible(df: DataFrame, features: Sequence[str], label: str = LABEL) -> DataFrame:
    """Rows usable for training: a label and no null or NaN feature."""
    cond = F.col(label).isNotNull()
    for c in features:
        cond = cond & ~is_bad(df, c)
    return df.where(cond)


def keyed_share(key, seed: int) -> Column:
    """A repeatable number from 0 to 1 drawn for each key."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def keyed_test_flag(key, seed: int, test_share: float) -> Column:
    """True for rows on the test side of the repeatable keyed split."""
    return keyed_share(key, seed) >= F.lit(1.0 - test_share)


def train_test(
    df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 12345, key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Training and test parts of ``df`` in the proportions ``weights``.

    With ``key`` the split is the keyed md5 rule (repeatable whatever the partitioning, and rows
    with equal keys stay together); without it, Spark's seeded ``randomSplit``.
    """
    if key is None:
        train, test = df.randomSplit(list(weights), seed=seed)
        return train, test
    share = weights[1] / (weights[0] + weights[1])
    flag = keyed_test_flag(key, seed, share)
    return df.where(~flag), df.where(flag)


def decode_label(index, labels: Sequence[str], lower: bool = True) -> Column:
    """Class name of a label index, in the order a fitted indexer holds (``StringIndexerModel.labels``).

    Decoding with the fitted order, rather than fixed names, stays right when the class
    frequencies, and so the indices, change.
    """
    idx = F.col(index) if isinstance(index, str) else index
    names = F.array(*[F.lit(x.lower() if lower else x) for x in labels])
    return F.element_at(names, idx.cast("int") + 1)


def label_indexer(label: str = LABEL) -> StringIndexer:
    """Indexer giving the most frequent label 0.0 (ties in byte order)."""
    return StringIndexer(
        inputCol=label, outputCol=INDEXED_LABEL, stringOrderType="frequencyDesc", handleInvalid="error"
    )


def preparation(features: Sequence[str], label: str = LABEL) -> Pipeline:
    """Label index, feature vector, division by the sample standard deviation."""
    return Pipeline(
        stages=[
            label_indexer(label),
            VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid="error"),
            StandardScaler(inputCol=FEATURES, outputCol=SCALED, withMean=False, withStd=True),
        ]
    )


def scaling_only(features: Sequence[str]) -> Pipeline:
    """Feature vector divided by the sample standard deviation, without a label."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid="error"),
            StandardScaler(inputCol=FEATURES, outputCol=SCALED, withMean=False, withStd=True),
        ]
    )
