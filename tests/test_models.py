"""Tests that the models beat naive baselines on the holdout years without data leakage."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from roadledger.crosscheck import statement
from roadledger.models import forecasts, imputation, injuries, queries
from roadledger.sources.tables import read_crashes, read_persons
from tests.support.results import query_duckdb, assert_same_rows, collect_sorted_rows
from tests.support.tables import crash, detail, frame, write_tables

HOLDOUT_FILTER = "crash_date >= '2022-01-01'"


def scalar(data_dir, sql):
    return query_duckdb(data_dir, sql)[0][0]


def replace_holdout_values(df, column, value):
    """Replace the column's non-null values in the holdout years with a dummy value."""
    should_replace = f"{HOLDOUT_FILTER} AND {column} IS NOT NULL"
    return df.withColumn(column, expr(f"if({should_replace}, {value}, {column})"))


def test_injury_classifier_meets_holdout_auc_and_log_loss_thresholds(spark, city):
    scored_pdf = queries.injury_crash_classifier(spark, city).toPandas()
    is_injury = scored_pdf.label == 1
    probabilities = scored_pdf.probability
    auc = (probabilities.rank()[is_injury].mean() - (is_injury.sum() + 1) / 2) / (
        ~is_injury
    ).sum()
    base_rate = scalar(
        city, f"SELECT avg((injured > 0)::INT) FROM crashes WHERE NOT {HOLDOUT_FILTER}"
    )

    def log_loss(predicted):
        return -np.log(np.where(is_injury, predicted, 1 - predicted)).mean()

    assert auc > 0.7
    assert log_loss(probabilities) < 0.95 * log_loss(base_rate)


@pytest.mark.parametrize(
    ("training", "probability"),
    [([], 0.5), ([0] * 30, 0.0), ([2] * 30, 1.0), ([0, 0, 0, 1], 0.25)],
)
def test_classifier_predicts_base_rate_for_degenerate_training_data(
    spark, training, probability
):
    crashes = [
        *(crash(1, injured=count) for count in training),
        crash(2, "2022-01-01", injured=0),
    ]
    scored_df = injuries.injury_probabilities(frame(spark, "crashes", crashes))
    assert collect_sorted_rows(scored_df, "collision_id", "probability") == [
        (2, probability)
    ]


def test_odds_ratios_minimize_row_level_loss(spark, tables):
    terms_sql = ", ".join(
        f"if({condition}, 1, 0)" for condition in injuries.ODDS_TERMS.values()
    )
    label_sql = "(person_inj IN ('Injured', 'Killed'))::INT"
    training_sql = (
        f"SELECT {terms_sql}, 1, {label_sql} FROM persons WHERE person_inj IS NOT NULL"
    )
    rows = np.array(query_duckdb(tables, training_sql))
    fitted_terms = {
        row.term: row for row in queries.injury_odds_ratios(spark, tables).collect()
    }
    if not len(rows):
        assert not fitted_terms
        return
    fitted_terms = [fitted_terms[term] for term in (*injuries.ODDS_TERMS, "intercept")]
    design_matrix, labels = rows[:, :-1], rows[:, -1]
    coefficients = np.log([row.odds_ratio for row in fitted_terms])
    residuals = 1 / (1 + np.exp(-design_matrix @ coefficients)) - labels
    assert design_matrix.T @ residuals + [*coefficients[:-1], 0] == pytest.approx(
        0, abs=1e-7
    )
    assert [row.term_rows for row in fitted_terms] == design_matrix.sum(axis=0).tolist()


def test_logistic_fit_converges_with_large_counts_and_perfect_separation():
    design_matrix = np.array([[1, 1], [0, 1]])
    trials = np.array([10**9, 10**11])
    events = np.array([10**9, 0])
    penalty = np.array([1.0, 0.0])
    coefficients = injuries.fit_logistic(design_matrix, trials, events, penalty)
    residuals = trials / (1 + np.exp(-design_matrix @ coefficients)) - events
    assert design_matrix.T @ residuals + penalty * coefficients == pytest.approx(
        0, abs=1e-4
    )


def test_age_imputation_beats_mean_baseline(spark, city):
    holdout_pdf = (
        queries.impute_person_age(spark, city).where("purpose = 'test'").toPandas()
    )
    rmse = np.sqrt(((holdout_pdf.predicted_age - holdout_pdf.known_age) ** 2).mean())
    assert rmse < 0.92 * holdout_pdf.known_age.std()


def test_borough_imputation_meets_accuracy_threshold(spark, city):
    holdout_pdf = (
        queries.borough_from_coordinates(spark, city)
        .where("purpose = 'test'")
        .toPandas()
    )
    assert (holdout_pdf.predicted_borough == holdout_pdf.borough).mean() > 0.95


def test_imputation_returns_null_without_training_data(spark):
    crashes_df = frame(spark, "crashes", [crash(1, latitude=41.0, longitude=-52.0)])
    persons_df = frame(spark, "persons", [detail(1, 1, age=999)])
    assert collect_sorted_rows(
        imputation.estimate_boroughs(crashes_df), "predicted_borough"
    ) == [(None,)]
    assert collect_sorted_rows(
        imputation.estimate_ages(persons_df), "predicted_age"
    ) == [(None,)]


@pytest.mark.parametrize(
    ("query", "rows", "is_sound"),
    [
        (
            queries.injury_crash_classifier,
            "crashes_to_score",
            "probability BETWEEN 0 AND 1",
        ),
        (
            queries.impute_person_age,
            "ages_to_estimate",
            "predicted_age BETWEEN 0 AND 120",
        ),
        (
            queries.borough_from_coordinates,
            "boroughs_to_estimate",
            "predicted_borough != ''",
        ),
        (
            queries.monthly_crash_forecast,
            "months_to_forecast",
            "forecast BETWEEN 0 AND 1e6",
        ),
        (
            queries.intersection_risk_forecast,
            "intersections_to_forecast",
            "expected_2023 > 0 AND expected_2023 < 1e6",
        ),
    ],
    ids=["injuries", "ages", "boroughs", "months", "intersections"],
)
def test_every_row_gets_valid_prediction(spark, tables, query, rows, is_sound):
    result_df = query(spark, tables)
    expected = query_duckdb(tables, statement("roadledger.models", rows))
    assert_same_rows(result_df.where(is_sound).drop(result_df.columns[-1]), expected)


@pytest.mark.parametrize(
    ("model", "read", "column", "value"),
    [
        (injuries.injury_probabilities, read_crashes, "injured", 1),
        (imputation.estimate_ages, read_persons, "age", 99),
        (imputation.estimate_boroughs, read_crashes, "borough", "'Atlantis'"),
    ],
    ids=["injuries", "ages", "boroughs"],
)
def test_holdout_labels_do_not_leak_into_model(spark, city, model, read, column, value):
    def predict(df):
        result_df = model(df)
        return result_df.select(*result_df.columns[:2], result_df.columns[-1])

    input_df = read(spark, city)
    assert_same_rows(
        predict(replace_holdout_values(input_df, column, value)),
        collect_sorted_rows(predict(input_df)),
    )


def test_monthly_forecast_beats_seasonal_naive_baseline(spark, city):
    forecast_pdf = queries.monthly_crash_forecast(spark, city).toPandas()
    baseline_mae = (forecast_pdf.same_month_2022 - forecast_pdf.actual).abs().mean()
    assert (
        forecast_pdf.forecast - forecast_pdf.actual
    ).abs().mean() < 0.9 * baseline_mae


def test_intersection_forecast_beats_previous_year_baseline(spark, city):
    forecast_pdf = queries.intersection_risk_forecast(spark, city).toPandas()
    baseline_mse = ((forecast_pdf.crashes_2022 - forecast_pdf.crashes_2023) ** 2).mean()
    assert (
        (forecast_pdf.expected_2023 - forecast_pdf.crashes_2023) ** 2
    ).mean() < 0.7 * baseline_mse
    assert forecast_pdf.expected_2023.sum() == pytest.approx(
        forecast_pdf.crashes_2023.sum(), rel=0.2
    )


@pytest.mark.parametrize(
    "forecast", [forecasts.monthly_forecast, forecasts.intersection_forecast]
)
def test_target_year_does_not_leak_into_forecast(spark, city, forecast):
    def predict(df):
        result_df = forecast(df)
        return result_df.select(*result_df.columns[:2], result_df.columns[-1])

    crashes_df = read_crashes(spark, city)
    history_df = crashes_df.where("crash_date < '2023-01-01'")
    assert_same_rows(predict(history_df), collect_sorted_rows(predict(crashes_df)))


def test_every_crash_is_assigned_to_one_scenario(spark, tables):
    assignments_df = queries.crash_scenario_segments(spark, tables).dropna()
    expected = query_duckdb(tables, "SELECT collision_id FROM crash_figures")
    assert_same_rows(
        assignments_df.where("probability BETWEEN 0 AND 1").select("collision_id"),
        expected,
    )


def test_distinct_scenarios_are_assigned_to_disjoint_segments(spark, tmp_path):
    drunk_driving = {
        "crash_time": "02:00:00",
        "contr_f_vhc_1": "Alcohol",
        "vhc_1_code": "Sedan",
    }
    cyclist_injury = {
        "crash_time": "08:00:00",
        "injured": 1,
        "vhc_1_code": "Taxi",
        "vhc_2_code": "Bike",
    }
    data_dir = write_tables(
        tmp_path,
        crashes=[
            crash(
                i,
                f"2020-06-0{i % 7 + 1}",
                **(drunk_driving if i % 2 else cyclist_injury),
            )
            for i in range(200)
        ],
        persons=[detail(i, i, person_type="Bicyclist") for i in range(0, 200, 2)],
    )
    assignments = queries.crash_scenario_segments(spark, data_dir).collect()
    drunk_driving_segments = {
        row.segment for row in assignments if row.collision_id % 2
    }
    assert drunk_driving_segments.isdisjoint(
        row.segment for row in assignments if not row.collision_id % 2
    )


def test_detects_scenario_with_rare_contributing_factor(spark, tmp_path):
    common_fields = {
        "crash_time": "12:00:00",
        "vhc_1_code": "Sedan",
        "on_street_name": "Elm",
    }
    rare_fields = {"crash_time": "02:00:00", "vhc_1_code": "Moped", "injured": 1}
    reports = [
        {**common_fields, "contr_f_vhc_1": f"factor {i % 14}"} for i in range(14 * 30)
    ]
    reports += [{**rare_fields, "contr_f_vhc_1": "Deer"}] * 25
    crashes = [crash(i, **report) for i, report in enumerate(reports)]
    data_dir = write_tables(tmp_path, crashes=crashes)
    assignments_df = queries.crash_scenario_segments(spark, data_dir)
    assert assignments_df.select("factor").distinct().count() == 15
    deer_scenario_df = assignments_df.where(col("scenario").contains("factor: deer"))
    assert collect_sorted_rows(deer_scenario_df, "factor") == [("deer",)] * 25


def test_rarest_category_of_high_cardinality_feature_affects_predictions(spark):
    train_categories = [f"kind {i}" for i in range(300) for _ in range(25)] + [
        "rare"
    ] * 19
    test_categories = ["rare", "kind 7"]
    crashes = [
        *(
            crash(1, vhc_1_code=name, injured=int(name == "rare" or i % 5 == 0))
            for i, name in enumerate(train_categories)
        ),
        *(
            crash(i, "2022-01-01", vhc_1_code=name, injured=0)
            for i, name in enumerate(test_categories)
        ),
    ]
    scored_df = injuries.injury_probabilities(frame(spark, "crashes", crashes))
    (_, rare_prediction), (_, common_prediction) = collect_sorted_rows(
        scored_df, "collision_id", "probability"
    )
    assert rare_prediction > common_prediction + 0.15

    persons = [
        *(
            detail(9, 1, pos_in_vhc=name, age=5 if name == "rare" else 45)
            for name in train_categories
        ),
        *(detail(i, 1, pos_in_vhc=name) for i, name in enumerate(test_categories)),
    ]
    imputed_df = imputation.estimate_ages(frame(spark, "persons", persons))
    (_, rare_prediction), (_, common_prediction) = collect_sorted_rows(
        imputed_df, "unique_id", "predicted_age"
    )
    assert rare_prediction < common_prediction - 15
