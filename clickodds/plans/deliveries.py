"""Jobs to train a model once and score later request files without retraining.

Both jobs share one output path, which contains ``snapshot``, ``features``, ``model`` and, for the
latest delivery of requests, ``quarantine`` and ``scores``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, xxhash64

from clickodds.model.boosting import (
    DEFAULT_SETTINGS,
    BoostingSettings,
    ConversionModel,
    fit_with_early_stopping,
)
from clickodds.model.matrix import split_by_label
from clickodds.operators.joins import join_scores_to_requests
from clickodds.plans.features import write_features
from clickodds.plans.ingest import SNAPSHOT_FIELDS, prepare_text, read_requests
from clickodds.plans.snapshot import Snapshot
from clickodds.presets import STANDARD_FEATURES, UTC_OFFSET_HOURS, FeatureSpec
from clickodds.schema import ID
from clickodds.sources.delivery import TextSource
from clickodds.sources.score_file import write_score_file
from clickodds.sources.scratch import checkpoint
from clickodds.sources.text import FILE_NAME, LINE_NO


def train_from_text(
    spark: SparkSession,
    source: TextSource,
    output_path: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    spec: FeatureSpec = STANDARD_FEATURES,
    utc_offset_hours: float = UTC_OFFSET_HOURS,
) -> None:
    """Save a snapshot of the text logs, its dictionaries, and a model trained on the labelled clicks."""
    prepare_text(spark, source, f"{output_path}/snapshot", utc_offset_hours)
    features_df = write_features(
        spark, f"{output_path}/snapshot", f"{output_path}/features", spec
    )
    labelled_df, _ = split_by_label(features_df)
    fit_with_early_stopping(labelled_df, settings).model.save(
        spark, f"{output_path}/model"
    )


def score_delivery(
    spark: SparkSession,
    request_files: Sequence[str],
    output_path: str,
    spec: FeatureSpec = STANDARD_FEATURES,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Append request files to the snapshot, score them with the saved model and write the score file.

    Features are rebuilt because new clicks change the same-day features of existing ones.
    Resubmitting the same requests adds no rows. Returns one row per line of the score file, with
    the request's file name and line number and the `passthrough_columns` of the scored click.
    """
    model = ConversionModel.load(spark, f"{output_path}/model")
    requests_df = read_requests(spark, request_files, f"{output_path}/quarantine")
    snapshot_path = f"{output_path}/snapshot"
    Snapshot(spark, snapshot_path).append(
        requests_df.select(SNAPSHOT_FIELDS.names), _content_hash(requests_df)
    )
    features_df = write_features(spark, snapshot_path, f"{output_path}/features", spec)

    _, unlabelled_df = split_by_label(features_df)
    order_by = [FILE_NAME, LINE_NO]
    scores_df = model.score(unlabelled_df)
    scored_df = checkpoint(
        join_scores_to_requests(
            requests_df.select(*order_by, ID), scores_df, passthrough_columns
        )
    )
    write_score_file(scored_df, f"{output_path}/scores", order_by)
    return scored_df


def _content_hash(requests_df: DataFrame) -> str:
    """Return a content-based delivery id, so that resent files are recognised as duplicates."""
    checksum = F.hex(bit_xor(xxhash64(*requests_df.columns)))
    return requests_df.agg(concat_ws("-", count("*"), checksum)).first()[0]
