"""Statistics of the labelled sky objects: labels, features, splits, AUC checks, validity.

"Eligible" rows have a label and no null or NaN among the features (``run``, ``camcol`` and the
ten measures); repeated rows stay and count.  Per-feature statistics are computed wide (one
aggregation with an expression per feature) and unpivoted afterwards, so the shuffle carries one
partial row per task instead of one row per value.
"""

from __future__ import annotations

from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corvid.operators.evaluation import binned_auc, exact_auc
from corvid.operators.features import (
    INDEXED_LABEL,
    KEY,
    LABEL,
    SCALED,
    eligible,
    feature_names,
    is_bad,
    keyed_test_flag,
    label_indexer,
    numeric_columns,
    scaling_only,
)
from corvid.operators.validation import flag_invalid
from corvid.session import fresh_dir
from corvid.sources.tables import MEASURES, read_table, table_path

POSITIVE = "STAR"


def _objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sky_objects")


def _eligible(objects: DataFrame) -> DataFrame:
    return eligible(objects, feature_names(objects.schema))


def _unpivot_row(df: DataFrame, names, key: str, value: str) -> DataFrame:
    """Turn a one-row frame with one column per name into rows (key, value), in name order."""
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return df.selectExpr(f"stack({len(names)}, {pairs}) as (`{key}`, `{value}`)")


def label_counts(objects: DataFrame) -> DataFrame:
    """label, n, index: the label order a frequency-ordered indexer fits (ties in byte order)."""
    counts = objects.where(F.col(LABEL).isNotNull()).groupBy(F.col(LABEL).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col("label").asc())
    return counts.withColumn("index", (F.row_number().over(order) - 1).cast("double"))


def decode_labels(objects: DataFrame) -> DataFrame:
    """obj_id, indexed_label, decoded: labels indexed and decoded with the fitted order, lower-cased."""
    labelled = objects.where(F.col(LABEL).isNotNull()).select(KEY, LABEL)
    indexer = label_indexer().fit(labelled)
    indexed = indexer.transform(labelled)
    decoded = IndexToString(inputCol=INDEXED_LABEL, outputCol="_decoded", labels=indexer.labels).transform(indexed)
    return decoded.select(KEY, INDEXED_LABEL, F.lower("_decoded").alias("decoded"))


def feature_stddevs(objects: DataFrame) -> DataFrame:
    """column, stddev: sample standard deviation of each feature over eligible rows."""
    names = feature_names(objects.schema)
    wide = _eligible(objects).agg(*[F.stddev_samp(F.col(c).cast("double")).alias(c) for c in names])
    return _unpivot_row(wide, names, "column", "stddev")


def scaled_features(objects: DataFrame) -> DataFrame:
    """obj_id, scaled: each eligible row's features divided by their sample standard deviations."""
    names = feature_names(objects.schema)
    rows = _eligible(objects).select(KEY, *names)
    model = scaling_only(names).fit(rows)
    return model.transform(rows).select(KEY, vector_to_array(F.col(SCALED)).alias("scaled"))


def feature_summary_by_class(objects: DataFrame) -> DataFrame:
    """type, feature, n, mean, stddev, min, max over the non-null, non-NaN values of each measure."""
    labelled = objects.where(F.col(LABEL).isNotNull())
    aggs = []
    for m in MEASURES:
        v = F.when(~is_bad(objects, m), F.col(m))
        aggs += [
            F.count(v).alias(f"{m}__n"),
            F.avg(v).alias(f"{m}__mean"),
            F.stddev_samp(v).alias(f"{m}__stddev"),
            F.min(v).alias(f"{m}__min"),
            F.max(v).alias(f"{m}__max"),
        ]
    wide = labelled.groupBy(LABEL).agg(*aggs)
    parts = ", ".join(
        f"'{m}', `{m}__n`, `{m}__mean`, `{m}__stddev`, `{m}__min`, `{m}__max`" for m in MEASURES
    )
    return wide.selectExpr(LABEL, f"stack({len(MEASURES)}, {parts}) as (feature, n, mean, stddev, min, max)")


def feature_quantiles(objects: DataFrame, probabilities=(0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """feature, q, value: approximate quantiles (rank error about n/accuracy) of each measure."""
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    wide = objects.agg(
        *[F.percentile_approx(F.when(~is_bad(objects, m), F.col(m)), probs, accuracy).alias(m) for m in MEASURES]
    )
    long = _unpivot_row(wide, MEASURES, "feature", "values")
    pairs = long.select("feature", F.explode(F.arrays_zip(probs.alias("q"), F.col("values").alias("value"))).alias("z"))
    return pairs.select("feature", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def auc_by_feature(objects: DataFrame) -> DataFrame:
    """feature, auc: exact AUC of each measure as a STAR score over eligible rows."""
    return exact_auc(_eligible(objects), list(MEASURES), F.col(LABEL) == F.lit(POSITIVE))


def auc_by_feature_binned(objects: DataFrame, bins: int = 1000) -> DataFrame:
    """feature, auc as the ML evaluator computes it, the ROC curve thinned to ~bins points."""
    return binned_auc(_eligible(objects), list(MEASURES), F.col(LABEL) == F.lit(POSITIVE), bins)


def flag_invalid_objects(spark: SparkSession, objects: DataFrame, quarantine: str) -> DataFrame:
    """obj_id, valid, bad_columns for every row; invalid rows are written to ``quarantine``.

    Checked: run, camcol, the ten measures (null or NaN is bad) and the label (null is bad);
    the sentinel -9999 is a value like any other.
    """
    checked = ["run", "camcol", *MEASURES, LABEL]
    flagged = flag_invalid(objects, checked)
    flagged.where(~F.col("valid")).write.mode("errorifexists").parquet(quarantine)
    return flagged.select(KEY, "valid", "bad_columns")


# ------------------------------------------------------------------------- jobs over a tables dir

def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each class label of sky_objects with its row count and frequency-ordered index."""
    return label_counts(_objects(spark, tables_dir))


def decode_labels_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every labelled object's index and its name decoded with the fitted order."""
    return decode_labels(_objects(spark, tables_dir))


def numeric_feature_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """position, column, type of the feature columns, from the table's schema alone."""
    cols = numeric_columns(spark.read.parquet(table_path(tables_dir, "sky_objects")).schema, exclude=(LABEL,))
    rows = [(i + 1, name, kind) for i, (name, kind) in enumerate(cols)]
    return spark.createDataFrame(rows, "position int, column string, type string")


def feature_stddevs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of each feature over eligible sky objects."""
    return feature_stddevs(_objects(spark, tables_dir))


def scaled_features_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every eligible object's features divided by their sample standard deviations."""
    return scaled_features(_objects(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str, seed: int = 12345, test_share: float = 0.2) -> DataFrame:
    """obj_id, is_test by the keyed md5 rule, for every row."""
    return _objects(spark, tables_dir).select(KEY, keyed_test_flag(KEY, seed, test_share).alias("is_test"))


def random_split_70_30(spark: SparkSession, tables_dir: str) -> DataFrame:
    """obj_id, is_test of the seeded random split the single-tree job uses."""
    from corvid.plans.training import split_70_30

    train, test, _ = split_70_30(read_table(spark, tables_dir, "sky_objects"))
    return train.select(KEY, F.lit(False).alias("is_test")).unionByName(test.select(KEY, F.lit(True).alias("is_test")))


def roc_auc_by_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of each measure as a star score."""
    return auc_by_feature(_objects(spark, tables_dir))


def roc_auc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The evaluator's thinned-curve AUC of each measure as a star score."""
    return auc_by_feature_binned(_objects(spark, tables_dir))


def flag_invalid_objects_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and bad columns of every sky object; invalid rows go to a quarantine table."""
    return flag_invalid_objects(spark, _objects(spark, tables_dir), fresh_dir(spark, "object-quarantine"))


def feature_summary_by_class_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, standard deviation, minimum and maximum of each measure per class."""
    return feature_summary_by_class(_objects(spark, tables_dir))


def feature_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each measure."""
    return feature_quantiles(_objects(spark, tables_dir))


# ------------------------------------------------------------- the same results in DuckDB SQL
# The same results stated in DuckDB SQL over the tables registered as views, used by the tests.

_FEATURES = ("run", "camcol", *MEASURES)


def _sql_nan(m: str) -> str:
    # Tested on the value's text, because DuckDB may fold isnan() to false from Parquet
    # column statistics that leave NaN out.
    return f"""lower(CAST("{m}" AS VARCHAR)) LIKE '%nan'"""


_ELIGIBLE = "type IS NOT NULL AND run IS NOT NULL AND camcol IS NOT NULL AND " + " AND ".join(
    f'"{m}" IS NOT NULL AND NOT {_sql_nan(m)}' for m in MEASURES
)

LABEL_COUNTS_SQL = """
SELECT type AS label, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, type) - 1 AS DOUBLE) AS index
FROM sky_objects WHERE type IS NOT NULL GROUP BY type"""

DECODED_LABELS_SQL = f"""
SELECT o.obj_id, l.index AS indexed_label, lower(o.type) AS decoded
FROM sky_objects o JOIN ({LABEL_COUNTS_SQL}) l ON o.type = l.label"""

FEATURE_COLUMNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY column_index) AS INTEGER) AS position, column_name AS "column",
       CASE data_type WHEN 'INTEGER' THEN 'int' ELSE 'double' END AS type
FROM duckdb_columns() WHERE table_name = 'sky_objects' AND data_type IN ('INTEGER', 'DOUBLE') AND column_name <> 'type'"""

FEATURE_STDDEVS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", stddev_samp(CAST("{c}" AS DOUBLE)) AS stddev FROM sky_objects WHERE {_ELIGIBLE}"""
    for c in _FEATURES
)

SCALED_FEATURES_SQL = (
    "SELECT o.obj_id, ["
    + ", ".join(f'CASE WHEN s."{c}" = 0 THEN 0.0 ELSE CAST(o."{c}" AS DOUBLE) / s."{c}" END' for c in _FEATURES)
    + "] AS scaled\nFROM (SELECT * FROM sky_objects WHERE "
    + _ELIGIBLE
    + ") o, (SELECT "
    + ", ".join(f'stddev_samp(CAST("{c}" AS DOUBLE)) AS "{c}"' for c in _FEATURES)
    + " FROM sky_objects WHERE "
    + _ELIGIBLE
    + ") s"
)

KEYED_SPLIT_SQL = """
SELECT obj_id,
       CAST(('0x' || substr(md5('12345:' || CAST(obj_id AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 >= 0.8 AS is_test
FROM sky_objects"""

EXACT_AUC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{m}' AS feature,
       (sum(CASE WHEN pos THEN r END) - P * (P + 1) / 2.0) / (P * (n - P)) AS auc
FROM (SELECT type = 'STAR' AS pos,
             rank() OVER (ORDER BY "{m}") + (count(*) OVER (PARTITION BY "{m}") - 1) / 2.0 AS r,
             count(*) FILTER (WHERE type = 'STAR') OVER () AS P, count(*) OVER () AS n
      FROM sky_objects WHERE {_ELIGIBLE})
GROUP BY P, n"""
    for m in MEASURES
)

FLAGGED_OBJECTS_SQL = (
    "SELECT obj_id, len(bad) = 0 AS valid, bad AS bad_columns FROM (SELECT obj_id, list_filter(["
    + ", ".join(
        [f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in ("run", "camcol")]
        + [f"""CASE WHEN "{m}" IS NULL OR {_sql_nan(m)} THEN '{m}' END""" for m in MEASURES]
        + ["CASE WHEN type IS NULL THEN 'type' END"]
    )
    + "], lambda x: x IS NOT NULL) AS bad FROM sky_objects)"
)

FEATURE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT type, '{m}' AS feature, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT type, CASE WHEN NOT {_sql_nan(m)} THEN "{m}" END AS v FROM sky_objects WHERE type IS NOT NULL) GROUP BY type"""
    for m in MEASURES
)
