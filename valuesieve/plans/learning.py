"""Jobs that fit models to market data and save the fitted parameters with their outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from valuesieve.models import (
    anomalies,
    eps_forecast,
    eps_rise,
    fair_value,
    norms,
    styles,
)
from valuesieve.plans._inputs import read_periods, read_years
from valuesieve.plans.market import metric_percentiles
from valuesieve.plans.statements import join_statements
from valuesieve.sources.outputs import Outputs
from valuesieve.workspace import materialize, small_table


def clipped_metric_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each ratio's centre and spread per year using iterative sigma clipping."""
    return norms.compute_sigma_clipped_stats(read_years(spark, data_dir))


def cluster_value_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    num_clusters: int = styles.STYLE_COUNT,
) -> DataFrame:
    """Cluster stocks into investment styles based on their percentile profiles."""
    assignments = styles.assign_styles(
        metric_percentiles(spark, data_dir), num_clusters
    )
    centroids = Outputs(spark, out_dir).publish(
        "style_centres", styles.style_centres(assignments)
    )
    distances = styles.with_centre_distance(assignments, centroids)
    return distances.select("symbol", "cluster_no", "centre_distance")


def fit_fair_price_to_book(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Regress P/B on profitability and debt per year, and compare actual P/B with fair P/B."""
    training_df = materialize(
        fair_value.select_training_sample(read_years(spark, data_dir))
    )
    fitted_df = fair_value.fit_coefficients(training_df)
    coefficients = Outputs(spark, out_dir).publish("fair_value_coefficients", fitted_df)
    valuations = fair_value.with_fair_value(training_df, coefficients)
    return valuations.select(
        "symbol", "period_end", "fiscal_year", "pb", "fair_pb", "price_to_fair"
    )


def predict_eps_rise(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_predicted_year: int = eps_rise.FIRST_PREDICTED_YEAR,
) -> DataFrame:
    """Train on earlier years and predict the probability that EPS rises after each holdout year."""
    outputs = Outputs(spark, out_dir)
    examples = materialize(
        eps_rise.label_years(read_years(spark, data_dir), first_predicted_year)
    )
    model = eps_rise.RiseModel.fit(examples.filter("for_training"))
    outputs.publish("eps_rise_model", model.to_frame(spark))
    predictions = examples.filter("held_out").select(
        "symbol", "period_end", "eps_rose", model.probability().alias("probability")
    )
    outputs.publish("eps_rise_quality", eps_rise.evaluate_predictions(predictions))
    return predictions


def forecast_quarterly_eps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast each company's latest quarterly EPS from earlier quarters, and report the error."""
    outputs = Outputs(spark, out_dir)
    examples = materialize(
        eps_forecast.build_quarterly_examples(read_periods(spark, data_dir))
    )
    weights = eps_forecast.fit_weights(examples.filter(~col("held_out")))
    weights_df = small_table(spark, weights.items(), "feature STRING, weight DOUBLE")
    outputs.publish("eps_forecast_model", weights_df)
    forecasts = examples.filter("held_out").select(
        "symbol",
        "period_end",
        col("eps").alias("actual_eps"),
        "previous_eps",
        eps_forecast.forecast(weights).alias("forecast_eps"),
    )
    outputs.publish("eps_forecast_errors", eps_forecast.evaluate_forecasts(forecasts))
    return forecasts


def score_statement_anomalies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the screen's input periods by how likely they are to contain vendor errors."""
    signals = materialize(
        anomalies.compute_period_signals(join_statements(spark, data_dir))
    )
    baselines = Outputs(spark, out_dir).publish(
        "statement_norms", anomalies.fit_signal_baselines(signals)
    )
    return anomalies.score_periods(signals, baselines)
