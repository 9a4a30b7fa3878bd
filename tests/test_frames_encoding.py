"""Stacking, filters, vocabularies, index encoding and feature vectors."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from keelson.operators.encoding import fit_index, numeric_fill, vector_assembler, vocabulary
from keelson.operators.frames import labelled, misclassified, to_submission, union_by_name, unlabelled
from keelson.plans import stages
from keelson.plans.spec import PASSENGERS


def test_union_by_name_keeps_left_order_and_duplicates(spark):
    left = spark.createDataFrame([(1, "a")], "id int, s string")
    right = spark.createDataFrame([("a", 1)], "s string, id int")
    out = union_by_name(left, right)
    assert out.columns == ["id", "s"]
    assert [tuple(r) for r in out.collect()] == [(1, "a"), (1, "a")]


def test_union_by_name_casts_text_mismatch(spark):
    left = spark.createDataFrame([(1,)], "x int")
    right = spark.createDataFrame([("one",)], "x string")
    assert sorted(r[0] for r in union_by_name(left, right).collect()) == ["1", "one"]


def test_union_by_name_refuses_a_missing_column(spark):
    with pytest.raises(AnalysisException):
        union_by_name(spark.createDataFrame([(1, 2.0)], "id int, fare double"), spark.createDataFrame([(1,)], "id int"))


def test_merge_gives_unlabelled_rows_a_typed_null_label(spark):
    train = spark.createDataFrame([(1, 1, "x")], "PassengerId bigint, Survived int, Name string")
    test = spark.createDataFrame([("y", 2)], "Name string, PassengerId bigint")
    merged = stages.merge(train, test, PASSENGERS)
    assert merged.dtypes == [("PassengerId", "bigint"), ("Survived", "int"), ("Name", "string")]
    assert sorted(tuple(r) for r in merged.collect()) == [(1, 1, "x"), (2, None, "y")]
    assert labelled(merged, "Survived").count() == 1
    assert unlabelled(merged, "Survived").count() == 1


def test_misclassified_and_submission(spark):
    df = spark.createDataFrame([(1, 0, 0.0), (2, 1, 0.0), (3, None, 1.0)], "id bigint, y int, prediction double")
    assert [r.id for r in misclassified(df, "y", "prediction").collect()] == [2]
    sub = to_submission(df, "id", "y")
    assert sub.dtypes == [("id", "bigint"), ("y", "int")]


def test_vocabulary_ranks_by_count_then_code_point(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "c", "c", None, None, None, "B"]], "s string")
    vocab = {r.category: (r.idx, r.n) for r in vocabulary(df, ["s"]).collect()}
    assert vocab == {"c": (0, 2), "B": (1, 1), "a": (2, 1), "b": (3, 1)}


def test_index_maps_null_and_unseen_to_own_vocabulary_size(spark):
    fit = spark.createDataFrame([(v, w) for v, w in zip(["b", "a", "c", "c", None, None, None],
                                                        ["x", "x", "y", "z", "z", "z", "w"])], "s string, t string")
    model = fit_index(fit, ["s", "t"], ["s_i", "t_i"])
    new = spark.createDataFrame([("c", "z"), ("a", None), (None, "q"), ("zzz", "x")], "s string, t string")
    got = [tuple(r) for r in model.transform(new).select("s_i", "t_i").collect()]
    assert got == [(0.0, 0.0), (1.0, 4.0), (3.0, 4.0), (3.0, 1.0)]


def test_discretized_indexes_are_plain_numbers(spark, sf0001):
    from keelson.plans.manifests import Manifests

    m = Manifests(spark, sf0001)
    out = m.discrete
    for c in PASSENGERS.index_cols:
        assert out.schema[c].metadata == {}
    features = stages.feature_pipeline(m.indexer, PASSENGERS).transform(m.clean)
    attrs = features.schema["features"].metadata["ml_attr"]["attrs"]
    assert "nominal" not in attrs and "binary" not in attrs


def test_assemble_fills_nulls(spark):
    df = spark.createDataFrame([(None, 2), (1.5, None)], "a double, b int")
    filled = vector_assembler(["a", "b"]).transform(numeric_fill(["a", "b"]).transform(df))
    rows = filled.select(vector_to_array("features").alias("f")).collect()
    assert [r.f for r in rows] == [[0.0, 2.0], [1.5, 0.0]]


def test_feature_matrix_equals_assembled_vectors(spark, sf0001):
    from keelson.plans import catalog
    from keelson.plans.manifests import Manifests

    m = Manifests(spark, sf0001)
    arrays = catalog.feature_matrix(spark, sf0001)
    vectors = stages.feature_pipeline(m.indexer, PASSENGERS).transform(m.clean).select(
        vector_to_array("features").alias("features"))
    assert arrays.select("features").exceptAll(vectors).count() == 0
    assert vectors.exceptAll(arrays.select("features")).count() == 0
    assert arrays.where(F.size("features") != 10).count() == 0


def test_vocabulary_indexes_have_no_gaps(spark, odd):
    from keelson.plans import catalog

    by_feature = {}
    for r in catalog.category_vocabulary(spark, odd).collect():
        by_feature.setdefault(r.feature, []).append((r.idx, r.n, r.category))
    assert set(by_feature) == set(PASSENGERS.categories)
    for rows in by_feature.values():
        rows.sort()
        assert [r[0] for r in rows] == list(range(len(rows)))
        for (_, n_a, cat_a), (_, n_b, cat_b) in zip(rows, rows[1:]):
            assert n_a > n_b or (n_a == n_b and cat_a < cat_b)


def test_duplicate_keys_with_a_hot_key(spark):
    from keelson.operators.profiling import duplicate_keys

    rows = [(1, None, "a")] * 300 + [(1, 1, "a"), (1, None, None), (2, 0, "b"), (3, None, "c"), (3, None, "c")]
    df = spark.createDataFrame(rows, "k int, y int, s string").repartition(6)
    got = {r.k: (r.n_rows, r.n_labelled, r.n_distinct) for r in duplicate_keys(df, "k", "y").collect()}
    assert got == {1: (302, 1, 3), 3: (2, 0, 1)}
