"""Training, tuning, evaluation and the model store, checked by their laws."""

import json
import math

import pytest
from pyspark.sql import functions as F

from corvid.operators.evaluation import evaluator_auc, exact_auc
from corvid.operators.features import eligible, feature_names
from corvid.plans import objects, training
from corvid.sources import storage
from corvid.sources.tables import MEASURES, read_table


@pytest.fixture(scope="module")
def selection(spark, sf001):
    return training.model_store(spark, sf001)


def test_report_has_both_families_and_the_store_layout(spark, selection):
    rows = {r.model: r for r in selection.report.collect()}
    assert set(rows) == {"dt", "rf"}
    assert rows["rf"].auc >= 0.85
    for family, r in rows.items():
        assert r.max_depth in (3, 10) and r.max_bins in (10, 30)
        assert r.params["maxDepth"] == str(r.max_depth) and r.params["maxBins"] == str(r.max_bins)
        saved = json.loads(storage.read_text(spark, f"{selection.root}/{family}/params.json"))
        assert saved["AUC"] == pytest.approx(r.auc) and saved["maxDepth"] == r.max_depth
    assert rows["rf"].params["numTrees"] == "20"
    for part in ("pipeline", "dt", "rf", "_STATE"):
        assert storage.exists(spark, f"{selection.root}/{part}")


def test_store_refuses_to_overwrite(spark, sf001, selection):
    with pytest.raises(FileExistsError):
        training.select_models(spark, read_table(spark, sf001, "sky_objects"), selection.root)


def test_tuning_scores_agree_with_the_report(spark, sf001, selection):
    grid = training.tuning_grid_scores(spark, sf001).collect()
    assert len(grid) == 8
    report = {r.model: r for r in selection.report.collect()}
    for family in ("dt", "rf"):
        points = [g for g in grid if g.model == family]
        best = max(points, key=lambda g: g.validation_auc)
        assert (best.max_depth, best.max_bins) == (report[family].max_depth, report[family].max_bins)


def test_forest_importances(spark, sf001, selection):
    rows = training.forest_feature_importances(spark, sf001).collect()
    assert [r.feature for r in rows] == ["run", "camcol", *MEASURES]
    assert all(0.0 <= r.importance <= 1.0 for r in rows)
    assert sum(r.importance for r in rows) == pytest.approx(1.0, abs=1e-9)


def test_confusion_counts_cover_the_test_rows(spark, sf001, selection):
    counts = training.confusion_counts(spark, sf001).collect()
    objects_df = read_table(spark, sf001, "sky_objects")
    n_test = eligible(objects_df, feature_names(objects_df.schema)).where(
        F.col("obj_id").isNotNull()
    ).select(
        (F.conv(F.substring(F.md5(F.concat(F.lit("12345:"), F.col("obj_id").cast("string"))), 1, 8), 16, 10).cast("double")
         / 2**32 >= 0.8).alias("t")
    ).where("t").count()
    for family in ("dt", "rf"):
        mine = [c for c in counts if c.model == family]
        assert sum(c.n for c in mine) == n_test
        correct = sum(c.n for c in mine if c.label == c.predicted)
        assert correct >= 0.8 * n_test


def test_reloaded_forest_predicts_the_same(spark, sf001, selection):
    rows = training.model_store_roundtrip(spark, sf001)
    assert rows.where(F.col("prediction") != F.col("reloaded_prediction")).count() == 0
    objects_df = read_table(spark, sf001, "sky_objects")
    assert rows.count() == eligible(objects_df, feature_names(objects_df.schema)).count()


def test_single_tree_split_and_preview(spark, data_dir_fixture=None):
    from tests.conftest import data_dir

    folder = f"{data_dir()}/sf0.1"
    result = training.tree_train_evaluate(spark, folder).first()
    objects_df = read_table(spark, folder, "sky_objects")
    n = eligible(objects_df, feature_names(objects_df.schema)).count()
    assert result.n_train + result.n_test == n
    assert abs(result.n_test / n - 0.3) <= 0.02
    assert result.auc >= 0.85
    preview = training.prediction_preview(spark, folder).collect()
    assert len(preview) == 5 and [p.obj_id for p in preview] == sorted(p.obj_id for p in preview)


def test_random_split_is_disjoint_and_complete(spark, sf001):
    split = objects.random_split_70_30(spark, sf001)
    objects_df = read_table(spark, sf001, "sky_objects")
    rows = eligible(objects_df, feature_names(objects_df.schema))
    ids = split.select("obj_id")
    assert ids.exceptAll(rows.select("obj_id")).count() == 0 and rows.select("obj_id").exceptAll(ids).count() == 0
    share = split.where("is_test").count() / split.count()
    assert 0.25 < share < 0.35


def test_exact_auc_agrees_with_the_evaluator_and_negation(spark, sf001):
    df = read_table(spark, sf001, "sky_objects")
    rows = eligible(df, feature_names(df.schema))
    positive = F.col("type") == "STAR"
    exact = {r.feature: r.auc for r in exact_auc(rows, list(MEASURES), positive, ranges=7).collect()}
    default = {r.feature: r.auc for r in objects.auc_by_feature(df).collect()}
    labelled = rows.withColumn("label", positive.cast("double"))
    negated = labelled.select("label", *[(-F.col(m)).alias(m) for m in MEASURES])
    flipped = {r.feature: r.auc for r in exact_auc(negated, list(MEASURES), F.col("label") == 1.0).collect()}
    for m in MEASURES:
        assert exact[m] == pytest.approx(evaluator_auc(labelled, m, "label", bins=0), abs=1e-12)
        assert default[m] == pytest.approx(exact[m], abs=1e-12)
        assert flipped[m] == pytest.approx(1 - exact[m], abs=1e-12)


def test_binned_auc_is_close_to_exact(spark, sf001):
    df = read_table(spark, sf001, "sky_objects")
    exact = {r.feature: r.auc for r in objects.auc_by_feature(df).collect()}
    for r in objects.auc_by_feature_binned(df).collect():
        assert abs(r.auc - exact[r.feature]) <= 0.005


def test_quartiles_are_within_rank_error(spark, sf001):
    df = read_table(spark, sf001, "sky_objects")
    got = objects.feature_quantiles(df).collect()
    values = {m: sorted(v for (v,) in df.select(m).collect() if v is not None and not math.isnan(v)) for m in MEASURES}
    for r in got:
        vals = values[r.feature]
        n = len(vals)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert ranks and min(abs(k - r.q * n) for k in ranks) <= 0.01 * n + 1


def test_label_index_orders_by_frequency_then_label(spark):
    # made-up labels: two tied classes and one more frequent
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "type string")
    rows = objects.label_counts(df).orderBy("index").collect()
    assert [(r["label"], r["n"], r["index"]) for r in rows] == [("c", 2, 0.0), ("a", 1, 1.0), ("b", 1, 2.0)]


def test_decoding_follows_the_fitted_order_when_stars_dominate(spark):
    # made-up objects where stars outnumber galaxies, so STAR gets index 0
    df = spark.createDataFrame([(1, "STAR"), (2, "STAR"), (3, "GALAXY")], "obj_id long, type string")
    rows = {r.obj_id: r for r in objects.decode_labels(df).collect()}
    assert rows[1].indexed_label == 0.0 and rows[1].decoded == "star"
    assert rows[3].indexed_label == 1.0 and rows[3].decoded == "galaxy"


def test_feature_columns_take_int_and_double_only(spark):
    df = spark.createDataFrame([], "id bigint, a int, b double, c float, d string, e decimal(5,2), type string, f int")
    assert feature_names(df.schema) == ["a", "b", "f"]


def test_keyed_split_keeps_equal_keys_together_and_is_complete(spark):
    from corvid.operators.features import train_test

    # made-up rows: keys 0..999, every tenth key repeated
    rows = [(k,) for k in range(1000)] + [(k,) for k in range(0, 1000, 10)]
    df = spark.createDataFrame(rows, "obj_id long")
    train, test = train_test(df, (0.8, 0.2), seed=12345, key="obj_id")
    a = {r.obj_id for r in train.collect()}
    b = {r.obj_id for r in test.collect()}
    assert not a & b and a | b == set(range(1000))
    assert train.count() + test.count() == len(rows)
    assert 0.15 < len(b) / 1000 < 0.25


def test_store_is_replaced_only_when_asked(spark, tiny, scratch):
    root = scratch("store-overwrite")
    objects_df = read_table(spark, tiny, "sky_objects")
    first = training.select_models(spark, objects_df, root, depths=(3,), bins=(10,))
    with pytest.raises(FileExistsError):
        training.select_models(spark, objects_df, root, depths=(3,), bins=(10,))
    second = training.select_models(spark, objects_df, root, overwrite=True, depths=(3,), bins=(10,))
    assert {r.model for r in second.report.collect()} == {"dt", "rf"}
    assert first.root == second.root and storage.exists(spark, f"{root}/_STATE")
