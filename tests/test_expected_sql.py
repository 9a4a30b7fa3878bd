"""Exact queries agree with their DuckDB statements, on regular and on dirty tables."""

import pytest

from keelson.plans import catalog
from keelson.plans import expected_sql as X
from tests.helpers import assert_same_rows, duck

CASES = {
    "merge_manifests": (catalog.merge_manifests, X.MERGE_MANIFESTS),
    "manifest_csv_round_trip": (catalog.manifest_csv_round_trip, X.MERGE_MANIFESTS),
    "clean_manifest": (catalog.clean_manifest, X.CLEAN_MANIFEST),
    "discretize_manifest": (catalog.discretize_manifest, X.DISCRETIZE_MANIFEST),
    "category_vocabulary": (catalog.category_vocabulary, X.CATEGORY_VOCABULARY),
    "feature_matrix": (catalog.feature_matrix, X.FEATURE_MATRIX),
    "keyed_split": (catalog.keyed_split, X.KEYED_SPLIT),
    "fold_assignment": (catalog.fold_assignment, X.FOLD_ASSIGNMENT),
    "label_balance": (catalog.label_balance, X.LABEL_BALANCE),
    "missing_value_profile": (catalog.missing_value_profile, X.MISSING_VALUE_PROFILE),
    "duplicate_passengers": (catalog.duplicate_passengers, X.DUPLICATE_PASSENGERS),
    "raw_title_counts": (catalog.raw_title_counts, X.RAW_TITLE_COUNTS),
    "ticket_class": (catalog.ticket_class, X.TICKET_CLASS),
    "survival_rate_by_feature": (catalog.survival_rate_by_feature, X.SURVIVAL_RATE_BY_FEATURE),
    "ticket_group_sizes": (catalog.ticket_group_sizes, X.TICKET_GROUP_SIZES),
    "category_frequency_by_split": (catalog.category_frequency_by_split, X.CATEGORY_FREQUENCY_BY_SPLIT),
    "top_ticket_codes": (catalog.top_ticket_codes, X.TOP_TICKET_CODES),
    "feature_auc": (catalog.feature_auc, X.FEATURE_AUC),
    "gender_baseline_submission": (catalog.gender_baseline_submission, X.GENDER_BASELINE_SUBMISSION),
    "gender_baseline_error": (catalog.gender_baseline_error, X.GENDER_BASELINE_ERROR),
    "ingest_manifest_csv": (catalog.ingest_manifest_csv, X.INGEST_MANIFEST_CSV),
    "csv_reject_report": (catalog.csv_reject_report, X.CSV_REJECT_REPORT),
    "csv_batch_report": (catalog.csv_batch_report, X.CSV_BATCH_REPORT),
    "stream_ingest_boarding": (catalog.stream_ingest_boarding, X.STREAM_INGEST_BOARDING),
    "unseen_categories": (catalog.unseen_categories, X.UNSEEN_CATEGORIES),
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_statement(spark, data_root, which, name):
    data_dir = f"{data_root}/{which}"
    query, sql = CASES[name]
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(query(spark, data_dir), expected)
