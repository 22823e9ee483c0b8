"""Validate models and approximate aggregates against held-out customers or exact results."""

import bisect
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from strongroom.plans.models import queries
from strongroom.plans.models.features import (
    FEATURES,
    aggregate_customer_signals,
    build_labelled_examples,
    build_feature_snapshots,
)
from strongroom.plans.models.risk import (
    MID_YEAR_CUTOFF,
    ModelRegistry,
    with_train_test_split,
)
from strongroom.plans.models.segments import MEASURES, Segmentation, with_cohesion
from strongroom.plans.reports.queries import (
    approx_active_customers,
    approx_amount_percentiles,
)
from strongroom.plans.warehouse import DerivedWarehouse
from strongroom.sql_specs import get_sql_spec, inline_dependencies
from tests.support import (
    OCT,
    assert_matches_sql,
    assert_rows_equal,
    database,
    collect_sorted_rows,
    sample_dir,
    get_parquet_mtimes,
)


def test_risk_model_is_calibrated_and_meets_holdout_auc_threshold(spark, target):
    source_dir = sample_dir("sf0.1")
    scored_df = queries.risk_model_scores(spark, source_dir, target)
    assert_matches_sql(scored_df.drop("score"), source_dir, get_sql_spec("risk_labels"))

    train, test = (
        scored_df.where(f"split = '{split}'").toPandas() for split in ("train", "test")
    )
    assert abs(train.score.mean() - train.label.mean()) < 0.001
    positives, negatives = (
        test.score[test.label == label].to_numpy() for label in (1, 0)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc > 0.7

    registry = ModelRegistry(spark, target)
    (version,) = registry.versions()
    assert registry.run(version)["quality"]["test"]["auc"] == pytest.approx(
        auc, abs=0.002
    )


def test_scores_are_independent_of_partitioning(spark, configure):
    first = collect_sorted_rows(queries.risk_model_scores(spark, sample_dir("sf0.01")))
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    second = collect_sorted_rows(queries.risk_model_scores(spark, sample_dir("sf0.01")))
    assert [row[3] for row in first] == pytest.approx(
        [row[3] for row in second], abs=1e-5
    )


def test_loads_after_cutoff_do_not_leak_into_features(spark, inputs):
    def build_example(*later_deposits):
        source_dir = inputs(
            base_customer=[
                {"customer_number": "c"},
                {"customer_number": "new", "load_ts": OCT},
            ],
            base_deposit=[{"customer_number": "c", "balance": "10"}, *later_deposits],
        )
        signals_df = aggregate_customer_signals(DerivedWarehouse(spark, source_dir))
        (row,) = collect_sorted_rows(
            build_labelled_examples(signals_df, MID_YEAR_CUTOFF), "label", *FEATURES
        )
        return row

    baseline = build_example()
    overdrawn = build_example(
        {"customer_number": "C", "balance": "-1", "load_ts": MID_YEAR_CUTOFF}
    )
    assert (baseline[0], overdrawn[0]) == (0, 1) and baseline[1:] == overdrawn[1:]


def test_model_fits_without_positive_labels(spark, inputs):
    source_dir = inputs(base_customer=[{"customer_number": f"c{n}"} for n in range(20)])
    assert set(
        collect_sorted_rows(queries.risk_model_scores(spark, source_dir), "score")
    ) == {(0.0,)}


def test_monitoring_tracks_each_version_and_reuses_stored_models(spark, target):
    source_dir = sample_dir("sf0.1")
    monitoring_df = queries.risk_model_monitoring(spark, source_dir, target)
    first_run = collect_sorted_rows(monitoring_df)
    model_mtimes = get_parquet_mtimes(f"{target}/models")
    metrics = monitoring_df.toPandas()

    assert metrics.groupby("model_version").size().tolist() == [5, 3]
    assert (
        metrics.score_psi[metrics.is_baseline == 1].tolist() == [0, 0]
        and metrics.score_psi.min() >= 0
    )
    is_latest = metrics.load_ts == metrics.load_ts.max()
    assert metrics.auc[is_latest].isna().all() and (metrics.auc[~is_latest] > 0.7).all()
    assert (metrics.mean_score - metrics.trouble_rate).abs().max() < 0.02

    assert_rows_equal(
        queries.risk_model_monitoring(spark, source_dir, target), first_run
    )
    assert get_parquet_mtimes(f"{target}/models") == model_mtimes


MONTHS = [datetime(2024, month, 1) for month in range(1, 10)]


@pytest.fixture
def nine_loads(inputs):
    """Write nine monthly loads with staggered sign-ups, deposit gaps and occasional overdrafts."""
    return inputs(
        base_customer=[
            {"customer_number": f"c{n}", "load_ts": MONTHS[n % 3]} for n in range(60)
        ],
        base_deposit=[
            {
                "customer_number": f"c{n}",
                "balance": str(n * load_index % 7 - 1),
                "load_ts": load_ts,
            }
            for load_index, load_ts in enumerate(MONTHS)
            for n in range(60)
            if (n + load_index) % 4
        ],
    )


def test_feature_snapshots_match_labelled_examples_at_each_cutoff(spark, nine_loads):
    signals_df = aggregate_customer_signals(DerivedWarehouse(spark, nine_loads)).cache()
    history_df = build_feature_snapshots(signals_df)
    for load_ts, next_load_ts in zip(MONTHS[::3], MONTHS[1::3]):
        as_of_df = signals_df.where(f"load_ts <= TIMESTAMP_NTZ '{next_load_ts}'")
        expected_df = build_labelled_examples(as_of_df, load_ts + timedelta(seconds=1))
        snapshot_df = history_df.where(f"load_ts = TIMESTAMP_NTZ '{load_ts}'")
        assert_rows_equal(snapshot_df.select(expected_df.columns), expected_df)
    signals_df.unpersist()


def test_every_stored_version_is_scored_at_every_later_load(spark, nine_loads, target):
    queries.risk_model_scores(spark, nine_loads, target)
    monitoring_df = queries.risk_model_monitoring(spark, nine_loads, target)
    start_months = {f"2024{month:02}01T000000000001": month for month in (1, 3, 5, 7)}
    start_months["20240702T000000000000"] = 7
    expected = [
        (version, load_ts)
        for version, month in start_months.items()
        for load_ts in MONTHS[month - 1 :]
    ]
    assert_rows_equal(monitoring_df.select("model_version", "load_ts"), expected)

    labelled_df = with_train_test_split(
        build_feature_snapshots(
            aggregate_customer_signals(DerivedWarehouse(spark, nine_loads))
        )
    )
    holdout_rates_df = (
        labelled_df.where("split = 'test'").groupBy("load_ts").avg("label")
    )
    assert_rows_equal(
        monitoring_df.select("load_ts", "held_out_trouble_rate").distinct(),
        holdout_rates_df,
    )


def test_stored_model_scores_single_load(spark, inputs, target):
    source_dir = inputs(base_customer=[{"customer_number": f"c{n}"} for n in range(20)])
    assert queries.risk_model_monitoring(spark, source_dir, target).count() == 0
    queries.risk_model_scores(spark, source_dir, target)
    monitoring_df = queries.risk_model_monitoring(spark, source_dir, target)
    assert collect_sorted_rows(monitoring_df, "customer_count", "auc") == [(20, None)]


def test_run_without_training_data_is_recorded_as_unfitted(spark, inputs, target):
    assert queries.risk_model_scores(spark, inputs(), target).count() == 0
    registry = ModelRegistry(spark, target)
    assert (
        registry.versions() == []
        and not registry.run("20240702T000000000000")["fitted"]
    )


def test_segments_are_cohesive_with_correct_centroid_distances(spark, target):
    source_dir = sample_dir("sf0.01")
    result = (
        queries.customer_segments(spark, source_dir, target)
        .orderBy("customer_id")
        .toPandas()
    )
    profile = (
        database(source_dir)
        .sql(get_sql_spec("customer_risk_profile"))
        .order("customer_id")
        .df()
    )

    log_measures = np.log1p(profile[list(MEASURES)].astype(float).clip(lower=0))
    features = (log_measures - log_measures.mean()) / log_measures.std(ddof=0)
    distances = (
        (features - features.groupby(result.segment).transform("mean")) ** 2
    ).sum(axis=1)
    assert result.customer_id.tolist() == profile.customer_id.tolist()
    assert np.allclose(result.squared_distance, distances)
    assert result.segment_size.equals(
        result.groupby("segment").segment.transform("size")
    )
    assert set(result.segment) == set(range(5)) and distances.mean() <= 2.6

    repartitioned_df = spark.createDataFrame(
        profile[["customer_id", *MEASURES]][::-1]
    ).repartition(5)
    stored_model = Segmentation.load(spark, target)
    assert np.allclose(Segmentation.fit(repartitioned_df).centres, stored_model.centres)


def test_identical_customers_form_one_segment(spark):
    measures = (f"0.7 AS {measure}" for measure in MEASURES)
    profile_df = spark.range(3).selectExpr("string(id) AS customer_id", *measures)
    result_df = with_cohesion(Segmentation.fit(profile_df).assign(profile_df))
    assert collect_sorted_rows(result_df) == [
        (customer, 0, 3, 0.0) for customer in "012"
    ]


def test_approx_active_customers_is_exact_at_low_cardinality(spark, source):
    estimates_df = approx_active_customers(spark, source)
    assert_matches_sql(estimates_df, source, get_sql_spec("exact_active_customers"))


def test_approx_active_customers_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark, inputs
):
    events = [
        {"customer_number": f"c{n}", "activity_timestamp": f"2024-01-0{day}"}
        for day in (1, 2)
        for n in range(day * 10_000, day * 10_000 + 30_000)
    ]
    columns = ("activity_date", "daily_customers", "customers_30d")
    estimates, estimates_with_duplicates = (
        collect_sorted_rows(
            approx_active_customers(spark, inputs(base_activity=rows)), *columns
        )
        for rows in (events, events[::-3] + events)
    )
    assert estimates == estimates_with_duplicates
    exact_counts = [(30_000, 30_000), (30_000, 40_000)]
    assert np.allclose([row[1:] for row in estimates], exact_counts, rtol=0.05)


@pytest.mark.parametrize("scale", [None, "sf0.1"])
def test_approx_percentiles_are_observed_amounts_within_rank_tolerance(
    spark, source, scale
):
    source_dir = sample_dir(scale) if scale else source
    query = """
        SELECT upper(coalesce(currency, 'VND')), trans_lv1, trans_amount
        FROM sat_transaction_details WHERE trans_amount IS NOT NULL
    """
    groups = defaultdict(list)
    for currency, category, amount in (
        database(source_dir).sql(inline_dependencies(query)).fetchall()
    ):
        groups[currency, category].append(amount)

    rows = collect_sorted_rows(approx_amount_percentiles(spark, source_dir))
    for currency, category, n, *estimates, max_amount in rows:
        amounts = sorted(groups.pop((currency, category)))
        assert (n, max_amount) == (len(amounts), amounts[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect.bisect_left(amounts, estimate) + 1
            max_rank = bisect.bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert min_rank - 0.001 * n - 1 <= quantile * n <= max_rank + 0.001 * n + 1
    assert not groups
