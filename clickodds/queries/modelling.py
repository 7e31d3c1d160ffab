"""Training, validation and scoring queries, using few boosting rounds so they run in seconds."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickodds.model import evaluation, experiments
from clickodds.model.baselines import compare_rate_predictors
from clickodds.model.boosting import BoostingSettings, fit_with_early_stopping
from clickodds.model.holdout import Holdout
from clickodds.model.matrix import input_columns, split_by_hour, split_by_label
from clickodds.operators.features import add_features, add_features_and_statistics
from clickodds.operators.group_stats import history_stat_columns
from clickodds.plans.publishing import publish_best
from clickodds.plans.scoring import (
    score_snapshot,
    score_unlabelled,
    write_fallback_scores,
)
from clickodds.presets import EXTRA_DAY, LOOKBACK_DAYS, TARGET_DAY, FeatureSpec
from clickodds.queries.feature_table import build_features, labelled_features
from clickodds.queries.inputs import (
    TEST_B,
    TRAIN,
    read_input,
    read_keyed_log,
    table_path,
    with_day_numbers,
)
from clickodds.queries.preparation import new_snapshot
from clickodds.schema import DAY, ID, LABEL, SCORE
from clickodds.sources.scratch import checkpoint, new_scratch_path

ROUNDS_SETTING = "spark.clickodds.queryRounds"
DEFAULT_ROUNDS = 20


def query_settings(spark: SparkSession) -> BoostingSettings:
    """Return the default boosting settings, with the number of rounds from the session config."""
    return BoostingSettings(
        rounds=int(spark.conf.get(ROUNDS_SETTING, str(DEFAULT_ROUNDS)))
    )


def _build_labelled_features(
    spark: SparkSession, sf_dir: str, days: tuple[int, ...] = (TARGET_DAY,)
) -> DataFrame:
    feature_fn = partial(add_features, spec=FeatureSpec(target_days=days))
    return checkpoint(labelled_features(spark, sf_dir, feature_fn))


def _score_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    holdout = Holdout.by_hour(_build_labelled_features(spark, sf_dir))
    return holdout.fit_and_score(
        query_settings(spark), report_path=new_scratch_path(spark, "holdout")
    )


def snapshot_to_score_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the end-to-end modelling job on the requests and return the lines of its score file."""
    return score_snapshot(
        spark,
        new_snapshot(spark, sf_dir),
        table_path(sf_dir, TEST_B),
        new_scratch_path(spark, "scoring"),
        query_settings(spark),
    )


def publish_best_score_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return score files and holdout metrics for the four standard configurations, marking the best."""
    return publish_best(
        spark,
        new_snapshot(spark, sf_dir),
        table_path(sf_dir, TEST_B),
        new_scratch_path(spark, "setups"),
        replace(query_settings(spark), learning_rate=0.1, depth=4),
        holdout_hour=9,
    )


def baseline_score_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return fallback scores, using each requested item's previous-week conversion rate."""
    log_df = read_keyed_log(spark, sf_dir)
    requests_df = read_input(spark, sf_dir, TEST_B)
    return write_fallback_scores(
        log_df, requests_df, new_scratch_path(spark, "fallback-scores")
    )


def baseline_log_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the holdout log loss of the conversion-rate baselines a trained model must beat."""
    log_df = with_day_numbers(read_input(spark, sf_dir, TRAIN))
    return compare_rate_predictors(
        *split_by_hour(log_df.filter(col(DAY) == TARGET_DAY))
    )


def train_holdout_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the target day's early hours and score its remaining labelled clicks."""
    return _score_holdout(spark, sf_dir).select(ID, LABEL, SCORE)


def holdout_loss_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the holdout loss by hour, new vs. returning user, and known vs. unknown brand."""
    scored_df = _score_holdout(spark, sf_dir)
    return evaluation.loss_by_segment(scored_df, evaluation.standard_segments())


def holdout_calibration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare predicted and observed conversion rates per score decile of the holdout."""
    return evaluation.calibration_by_decile(_score_holdout(spark, sf_dir))


def holdout_loss_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training and holdout loss after each boosting round."""
    return experiments.loss_curves(
        Holdout.by_hour(_build_labelled_features(spark, sf_dir)), query_settings(spark)
    )


def train_class_balanced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the holdout with a class-balanced model. Scores are for ranking and are not calibrated."""
    holdout = Holdout.by_hour(_build_labelled_features(spark, sf_dir))
    positive_weight = holdout.train.balancing_weight
    scored_df = holdout.fit_and_score(query_settings(spark), positive_weight)
    return scored_df.select(
        ID, LABEL, lit(positive_weight).alias("positive_weight"), SCORE
    )


def train_with_extra_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the holdout with a model also trained on all labelled clicks from a non-sale day."""
    features_df = _build_labelled_features(spark, sf_dir, (EXTRA_DAY, TARGET_DAY))
    holdout = experiments.holdout_with_extra_day(features_df, TARGET_DAY, EXTRA_DAY)
    train_rows = lit(holdout.train.size).cast("long").alias("train_rows")
    return holdout.fit_and_score(query_settings(spark)).select(
        ID, LABEL, train_rows, SCORE
    )


def tune_on_holdout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grid-search two learning rates and two tree sizes, reporting the best holdout loss of each."""
    holdout = Holdout.by_hour(_build_labelled_features(spark, sf_dir))
    return experiments.tune(holdout, settings=query_settings(spark))


def feature_ablation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the holdout loss with and without each feature family."""
    features_df = checkpoint(
        labelled_features(spark, sf_dir, add_features_and_statistics)
    )
    optional_columns = history_stat_columns(max(LOOKBACK_DAYS))
    variants = experiments.family_variants(
        input_columns(features_df.drop(*optional_columns)), optional_columns
    )
    return experiments.compare_inputs(
        Holdout.by_hour(features_df), variants, query_settings(spark)
    )


def daily_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest with a separate model and holdout for each day up to and including the target day."""
    days = tuple(range(1, TARGET_DAY + 1))
    features_df = labelled_features(
        spark, sf_dir, partial(add_features, spec=FeatureSpec(days))
    )
    return experiments.backtest(features_df, days, query_settings(spark))


def refit_early_stopping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit on all labelled clicks with early stopping; return per-round loss and the best round."""
    labelled_df = _build_labelled_features(spark, sf_dir)
    fit_result = fit_with_early_stopping(labelled_df, query_settings(spark))
    fit_result.model.save(spark, new_scratch_path(spark, "model"))
    return experiments.stopping_history(spark, fit_result, labelled_df.count())


def feature_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the final model's inputs by feature importance."""
    labelled_df = _build_labelled_features(spark, sf_dir)
    fit_result = fit_with_early_stopping(labelled_df, query_settings(spark))
    return experiments.rank_inputs(spark, fit_result.model)


def score_with_saved_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save and reload the final model, then write and return scores for unlabelled target-day clicks."""
    features_df = checkpoint(build_features(spark, sf_dir))
    model_path = new_scratch_path(spark, "model")
    labelled_df, _ = split_by_label(features_df)
    fit_with_early_stopping(labelled_df, query_settings(spark)).model.save(
        spark, model_path
    )
    return score_unlabelled(features_df, model_path, new_scratch_path(spark, "scores"))
