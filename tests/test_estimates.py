"""Compare sketch estimates with exact results, and backtest models on data from after their training period."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length

from flockhouse.crosscheck import sql_for
from flockhouse.insights import queries, sketches
from flockhouse.insights.forecast import celebration_forecast
from flockhouse.insights.lapse_risk import lost_sheep_risk
from flockhouse.star.model import derive_star
from tests.support import (
    assert_same_table,
    make_checkin,
    group,
    make_attendance,
    make_meeting,
    run_sql,
    values,
)

DATASETS = ["sample_dir", "awkward_dir", "empty_dir"]
FIRST_FORECAST_WEEK = date(2026, 1, 19)


def area_under_roc(scores):
    ranks = scores.risk.rank()
    num_lapsed = scores.lapsed.sum()
    return (ranks[scores.lapsed].sum() - num_lapsed * (num_lapsed + 1) / 2) / (
        num_lapsed * (len(scores) - num_lapsed)
    )


def filter_facts_until(star, max_date_key, *fact_names):
    return star.replacing(
        **{
            name: star[name].where(col("date_key") <= max_date_key)
            for name in fact_names
        }
    )


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_unique_attendees_are_within_five_percent(request, spark, dataset):
    raw_dir = request.getfixturevalue(dataset)
    exact_by_period = {
        row["period"]: row
        for row in run_sql(raw_dir, sql_for("exact_unique_attendees")).to_pylist()
    }

    estimates = queries.approx_unique_attendees(spark, raw_dir).collect()

    assert sorted(row.period for row in estimates) == sorted(exact_by_period)
    for period, activities, people in estimates:
        assert activities == exact_by_period[period]["activities"]
        assert people == pytest.approx(
            exact_by_period[period]["people"], rel=0.05, abs=2
        )


def test_monthly_sketches_stay_small_and_accurate_for_a_million_people(
    spark, make_star, store
):
    date_key_col = (20240101 + col("id") % 2 * 100).cast("int").alias("date_key")
    shifts_df = spark.range(2_000_000).select(
        expr("id div 2").alias("member_key"), date_key_col
    )
    star = make_star().replacing(fact_serving=shifts_df)

    sketches_df = sketches.store_monthly_reach(star, store).read(sketches.MONTHLY_REACH)

    assert sketches_df.agg(F.max(length("people"))).first()[0] < 40_000
    assert (
        values(sketches.reach_by_period(sketches_df), "approx_people")
        == [pytest.approx(1_000_000, rel=0.02)] * 4
    )


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_quartiles_have_rank_error_within_one_percent(request, spark, dataset):
    raw_dir = request.getfixturevalue(dataset)
    exact_rows = run_sql(raw_dir, sql_for("personal_attendance_rates")).to_pylist()
    rates_by_key = {
        (row["congregation_label"], row["year"]): row["rates"] for row in exact_rows
    }

    estimates = queries.approx_attendance_quantiles(spark, raw_dir).collect()

    assert len(estimates) == len(rates_by_key)
    for label, year, people, *quartiles in estimates:
        rates = rates_by_key[label, year]
        assert people == len(rates)
        assert quartiles == sorted(quartiles)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            min_rank = max(math.floor((quantile - 0.01) * people), 1)
            max_rank = min(math.ceil((quantile + 0.01) * people + 1), people)
            assert rates[min_rank - 1] <= estimate <= rates[max_rank - 1]


@pytest.mark.parametrize("dataset", DATASETS)
def test_every_recent_attendee_has_risk_score_and_actual_outcome(
    request, spark, dataset
):
    raw_dir = request.getfixturevalue(dataset)

    scores = queries.lost_sheep_risk(spark, raw_dir).toArrow()

    assert_same_table(
        scores.drop_columns("risk"), run_sql(raw_dir, sql_for("lapse_outcomes"))
    )
    assert all(0 <= risk <= 1 for risk in scores["risk"].to_pylist())


def test_risk_model_meets_auc_threshold_without_data_leakage(spark, sample_dir):
    star = derive_star(spark, sample_dir)
    truncated_star = filter_facts_until(
        star,
        20250915,
        "fact_cg_attendance",
        "fact_celebration_attendance",
        "fact_serving",
    )

    scores_df = lost_sheep_risk(star)

    assert area_under_roc(scores_df.toPandas()) >= 0.75
    assert values(lost_sheep_risk(truncated_star), "member_key", "risk") == values(
        scores_df, "member_key", "risk"
    )


def test_historical_call_list_matches_backtest_scores_in_descending_order(
    spark, sample_dir
):
    backtest_scores = values(
        queries.lost_sheep_risk(spark, sample_dir), "member_key", "risk"
    )

    call_list = queries.lost_sheep_call_list(
        spark, sample_dir, as_of=date(2025, 9, 15)
    ).collect()

    assert [(row.member_key, row.risk) for row in call_list] == sorted(
        backtest_scores, key=lambda score: -score[1]
    )


def test_current_scores_have_null_outcomes_and_require_no_history(make_star):
    records = [make_attendance(1, 1, "1"), make_attendance(1, 2, "0")]
    star = make_star(
        groups=[group(1)],
        events=[make_meeting(1, start="2026-03-01")],
        attendance=records,
    )

    assert values(lost_sheep_risk(star, cutoff=star.as_of)) == [(1, 0.5, None)]


@pytest.mark.parametrize("dataset", DATASETS)
def test_forecast_covers_every_week_with_error_comparable_to_baseline(
    request, spark, dataset
):
    raw_dir = request.getfixturevalue(dataset)
    baseline = run_sql(raw_dir, sql_for("recent_mean_forecast"))

    forecast = queries.celebration_forecast(spark, raw_dir).toArrow()

    def total_absolute_error(table):
        return sum(
            abs(row["forecast_checkins"] - row["actual_checkins"])
            for row in table.to_pylist()
        )

    assert_same_table(
        forecast.drop_columns("forecast_checkins"),
        baseline.drop_columns("forecast_checkins"),
    )
    assert all(
        0 <= value < math.inf for value in forecast["forecast_checkins"].to_pylist()
    )
    if sum(forecast["actual_checkins"].to_pylist()) >= 400:
        assert total_absolute_error(forecast) <= 1.25 * total_absolute_error(baseline)


def test_forecast_has_no_data_leakage(spark, sample_dir):
    star = derive_star(spark, sample_dir)
    columns = ("congregation_label", "week_start", "forecast_checkins")
    truncated_star = filter_facts_until(star, 20260118, "fact_celebration_attendance")

    assert values(celebration_forecast(truncated_star), *columns) == values(
        celebration_forecast(star), *columns
    )


@pytest.mark.parametrize("as_of", [date(2026, 1, 18), date(2026, 1, 24)])
def test_historical_outlook_matches_backtest_forecast(spark, sample_dir, as_of):
    backtest_df = queries.celebration_forecast(spark, sample_dir).drop(
        "actual_checkins"
    )

    assert values(queries.celebration_outlook(spark, sample_dir, as_of)) == values(
        backtest_df
    )


def test_forecast_captures_yearly_seasonality(make_star):
    counts = {week: 400 if week % 52 == 2 else 100 for week in range(-120, 0)}
    checkin_dates = [
        FIRST_FORECAST_WEEK + timedelta(weeks=week)
        for week, count in counts.items()
        for _ in range(count)
    ]
    star = make_star(
        checkin_events=[{"ce_name": "Tamil"}],
        checkin_attendance=[make_checkin(None, day) for day in checkin_dates],
    )

    weekly_forecasts = [
        count
        for _, count in values(
            celebration_forecast(star), "week_start", "forecast_checkins"
        )
    ]

    assert weekly_forecasts.pop(2) > 200
    assert weekly_forecasts == [pytest.approx(100, rel=0.02)] * 7
    with pytest.raises(ValueError, match="Monday"):
        celebration_forecast(star, first_week=date(2026, 1, 20))
