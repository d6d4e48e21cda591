"""Quality, scaler and segment-report queries against their reference SQL."""

import os

import pytest

from shopseg.plans import reports as plans
from tests.compare import assert_matches_sql

CASES = [
    (plans.repeated_sales_keys, plans.REPEATED_SALES_KEYS_SQL),
    (plans.arrival_lag_histogram, plans.ARRIVAL_LAG_HISTOGRAM_SQL),
    (plans.source_file_quality, plans.SOURCE_FILE_QUALITY_SQL),
    (plans.scaler_fit, plans.SCALER_FIT_SQL),
    (plans.scaler_apply, plans.SCALER_APPLY_SQL),
    (plans.scaler_roundtrip, plans.SCALER_ROUNDTRIP_SQL),
    (plans.cluster_summary, plans.CLUSTER_SUMMARY_SQL),
    (plans.cluster_sizes, plans.CLUSTER_SIZES_SQL),
    (plans.cluster_profile, plans.CLUSTER_PROFILE_SQL),
    (plans.method_comparison, plans.METHOD_COMPARISON_SQL),
    (plans.shop_predictions, plans.SHOP_PREDICTIONS_SQL),
    (plans.segment_transition_matrix, plans.SEGMENT_TRANSITION_MATRIX_SQL),
    (plans.segment_stability_index, plans.SEGMENT_STABILITY_INDEX_SQL),
    (plans.cluster_share_drift, plans.CLUSTER_SHARE_DRIFT_SQL),
    (plans.monthly_sales_by_segment, plans.MONTHLY_SALES_BY_SEGMENT_SQL),
    (plans.carry_over_segment_numbers, plans.CARRY_OVER_SEGMENT_NUMBERS_SQL),
    (plans.cluster_exemplars, plans.CLUSTER_EXEMPLARS_SQL),
    (plans.segment_attribute_crosstab, plans.SEGMENT_ATTRIBUTE_CROSSTAB_SQL),
]


# Seasonal features are rounded to cents; a mean lying on a midpoint may round
# either way when sums are added in another order. Statistics over such
# features (scaler centres, scaled vectors, cluster means) then move by a cent
# over the scale or cluster size, so they are compared to 1e-3 relative.
DOWNSTREAM_OF_ROUNDING = {"scaler_fit", "scaler_apply", "scaler_roundtrip", "cluster_profile"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, query, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    tol = 1e-3 if query.__name__ in DOWNSTREAM_OF_ROUNDING else 1e-9
    assert_matches_sql(query(spark, base), base, sql, tol=tol)
