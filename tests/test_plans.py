"""Physical plans: no Python in the hot path, no needless shuffles, filters and columns pushed to the scan."""

from pyspark.sql import functions as F

from keelson.plans import stages
from keelson.plans.manifests import Manifests
from keelson.plans.spec import PASSENGERS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_and_clean_need_no_shuffle_and_no_python(spark, sf0001):
    m = Manifests(spark, sf0001)
    plan = _plan(m.clean)
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_each_text_is_searched_once_per_row(spark, sf0001):
    # A union has one such projection for each of its two manifests.
    plan = Manifests(spark, sf0001).clean._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == 2 and plan.count("regexp_replace(") == 2


def test_scoring_is_map_only(spark, sf0001):
    m = Manifests(spark, sf0001)
    model, _ = stages.fit_fixed(m.clean, m.indexer, PASSENGERS, "gini", 8, 3)
    plan = _plan(stages.score_unlabelled(m.clean, model, PASSENGERS))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan


def test_label_filter_and_columns_reach_the_scan(spark, sf0001):
    m = Manifests(spark, sf0001)
    df = m.labelled.where(F.col("Survived").isNotNull()).select("PassengerId", "Sex")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(Survived)]" in plan
    assert "ReadSchema: struct<PassengerId:bigint,Survived:int,Sex:string>" in plan


def test_profiles_aggregate_partially_before_the_shuffle(spark, sf0001):
    from keelson.plans import catalog

    plan = _plan(catalog.ticket_group_sizes(spark, sf0001))
    assert plan.count("HashAggregate") >= 2
