"""Predict who is likely to stop attending their cell group, so that leaders can prioritise follow-up calls."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    exp,
    inline,
    lit,
    log,
    log1p,
    struct,
    when,
)

from flockhouse.functions.congregations import congregation_label
from flockhouse.functions.dates import add_months, date_from_key, to_date_key
from flockhouse.insights import activity
from flockhouse.reports.membership import LOST_SHEEP_MONTHS
from flockhouse.session import cut_lineage, small_tasks
from flockhouse.star.model import Star

HISTORY_MONTHS = 6
RECENT_MONTHS = 2
# Training cut-offs, in months before the scoring cut-off. Their labels are known by the scoring cut-off.
TRAINING_LAGS = (LOST_SHEEP_MONTHS, LOST_SHEEP_MONTHS + 3, LOST_SHEEP_MONTHS + 6)
RIDGE_PENALTY = 0.001
RISK_DECIMALS = 6


def lost_sheep_risk(star: Star, cutoff: date | None = None) -> DataFrame:
    """Score the lapse risk of everyone who attended a cell group in the six months up to `cutoff`.

    `risk` is the probability of no attendance in the following six months, from a logistic regression that uses no
    data dated after the cut-off. `lapsed` is the observed outcome, or null if the outcome window has not ended.

    Args:
        cutoff: Defaults to six months before the star's reporting date, so that the scores can be backtested.
    """
    cutoff = cutoff or add_months(star.as_of, -LOST_SHEEP_MONTHS)
    cutoffs = [cutoff, *(add_months(cutoff, -lag) for lag in TRAINING_LAGS)]
    with small_tasks(star.spark):
        examples = cut_lineage(_build_examples(star, cutoffs))
    is_scoring_row = col("cutoff") == to_date_key(cutoff)
    risk = _fit_risk_model(examples.filter(~is_scoring_row))
    outcome_is_known = add_months(cutoff, LOST_SHEEP_MONTHS) <= star.as_of
    return examples.filter(is_scoring_row).select(
        "member_key",
        F.round(risk, RISK_DECIMALS).alias("risk"),
        when(lit(outcome_is_known), col("lapsed")).alias("lapsed"),
    )


def lost_sheep_call_list(star: Star) -> DataFrame:
    """Return current attendees with their name and congregation, ordered by descending lapse risk."""
    return (
        lost_sheep_risk(star, cutoff=star.as_of)
        .join(star["dim_member"], "member_key", "left")
        .select("member_key", "full_name", congregation_label(), "risk")
        .orderBy(desc("risk"), "member_key")
    )


def _build_examples(star: Star, cutoffs: Sequence[date]) -> DataFrame:
    """Build one row per cut-off and attendee active at that time, with activity aggregates and the `lapsed` label."""
    windows = [
        struct(
            lit(to_date_key(add_months(cutoff, -HISTORY_MONTHS))).alias(
                "history_after"
            ),
            lit(to_date_key(add_months(cutoff, -RECENT_MONTHS))).alias("recent_after"),
            lit(to_date_key(cutoff)).alias("cutoff"),
            lit(to_date_key(add_months(cutoff, LOST_SHEEP_MONTHS))).alias(
                "outcome_until"
            ),
        )
        for cutoff in cutoffs
    ]
    date_key = col("date_key")
    is_recent = date_key > col("recent_after")

    def is_past_event(kind: int) -> Column:
        return (col("kind") == kind) & (date_key <= col("cutoff"))

    return (
        activity.get_activities_and_absences(
            star, since=add_months(min(cutoffs), -HISTORY_MONTHS)
        )
        .select("*", inline(array(*windows)))
        .filter((date_key > col("history_after")) & (date_key <= col("outcome_until")))
        .groupBy("member_key", "cutoff")
        .agg(
            F.max(when(is_past_event(activity.CELL_GROUP), date_key)).alias(
                "last_presence"
            ),
            count_if(is_past_event(activity.CELL_GROUP)).alias("presences"),
            count_if(is_past_event(activity.ABSENCE)).alias("absences"),
            count_if(is_past_event(activity.CELL_GROUP) & is_recent).alias(
                "recent_presences"
            ),
            count_if(is_past_event(activity.ABSENCE) & is_recent).alias(
                "recent_absences"
            ),
            count_if(is_past_event(activity.CHECKIN) & is_recent).alias(
                "recent_checkins"
            ),
            count_if(is_past_event(activity.SHIFT) & is_recent).alias("recent_shifts"),
            (
                ~bool_or(
                    (col("kind") == activity.CELL_GROUP) & (date_key > col("cutoff"))
                )
            ).alias("lapsed"),
        )
        .filter(col("presences") > 0)
    )


def _features() -> dict[str, Column]:
    """Return the feature expressions, on similar scales so that one regularisation penalty suits them all."""
    weeks_absent = datediff(date_from_key("cutoff"), date_from_key("last_presence")) / 7
    count_cols = (
        "presences",
        "absences",
        "recent_presences",
        "recent_absences",
        "recent_checkins",
        "recent_shifts",
    )
    return {
        "log_weeks_away": log1p(weeks_absent),
        # Interaction term: an attendance gap is a stronger signal for a weekly attendee than for an occasional visitor.
        "gap_for_a_regular": log1p(weeks_absent) * log("presences"),
        **{f"log_{name}": log1p(name) for name in count_cols},
    }


def _fit_risk_model(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return the predicted risk as an expression over an example's columns."""
    n_examples, n_lapsed = train_df.agg(count("*"), count_if("lapsed")).first()
    if n_lapsed in (0, n_examples):
        # A classifier needs both classes, so fall back to the smoothed base rate.
        return lit((n_lapsed + 1) / (n_examples + 2))
    features = _features()
    labelled_df = train_df.withColumns(
        {**features, "label": col("lapsed").cast("double")}
    )
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled_df)
    model = GeneralizedLinearRegression(family="binomial", regParam=RIDGE_PENALTY).fit(
        assembled_df
    )
    terms = (
        feature * float(weight)
        for feature, weight in zip(features.values(), model.coefficients, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
