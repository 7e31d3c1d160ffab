"""Serve a stream of scoring requests from stored history features and a saved model.

A stream is pinned to the input version that its first batch used, so results never depend on when
the job was restarted. To serve a newer version, start a stream that writes to a new table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickodds.functions.keys import distinct_key_columns
from clickodds.model.boosting import DEFAULT_SETTINGS, BoostingSettings, ConversionModel
from clickodds.model.matrix import split_by_label
from clickodds.operators.days import number_days, filter_to_day
from clickodds.operators.encoding import encode_ids
from clickodds.operators.joins import lookup_batch
from clickodds.operators.key_totals import attach_totals
from clickodds.operators.prepare import clean_clicks
from clickodds.plans.history_store import HistoryTotals
from clickodds.plans.snapshot import Snapshot
from clickodds.presets import TARGET_DAY, UTC_OFFSET_HOURS
from clickodds.schema import ID, SCORE, TIME
from clickodds.sources.scratch import checkpoint
from clickodds.sources.stored import CommitMetadata, StoredOutput, StoredTable
from clickodds.streaming.runtime import start_foreach_batch

_SERVED_VERSION = "served_version"


def start_history_lookup(
    requests: DataFrame, totals_path: str, table_path: str, every: str | None = None
) -> StreamingQuery:
    """Enrich requests with history features from stored `HistoryTotals` and append to a table."""
    spark = requests.sparkSession
    served_version = StoredTable(spark, table_path).marks.get(_SERVED_VERSION)
    totals = HistoryTotals(spark, totals_path, version=served_version)
    add_history = _make_history_transform(totals)

    def enrich_batch(
        batch_df: DataFrame, table: StoredTable, metadata: CommitMetadata
    ) -> None:
        table.append(
            add_history(batch_df), {**metadata, _SERVED_VERSION: totals.table.version}
        )

    request_keys_df = requests.select(
        ID, TIME, *distinct_key_columns(totals.spec.history_keys)
    )
    return start_foreach_batch(request_keys_df, table_path, enrich_batch, every=every)


def publish_scorer(
    log_df: DataFrame,
    scorer_path: str,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    target_day: int = TARGET_DAY,
    utc_offset_hours: float = UTC_OFFSET_HOURS,
) -> None:
    """Build dictionaries, history totals and a model from a raw log, and publish as one version.

    The model has no same-day features, so it needs only data that is available at click time.
    Training and serving read their history features from the same totals.
    """
    spark = log_df.sparkSession

    def write_artifacts(folder: str) -> None:
        clicks = number_days(
            Snapshot(spark, f"{folder}/snapshot").replace([log_df], utc_offset_hours)
        )
        totals = HistoryTotals(spark, f"{folder}/totals").replace(clicks, target_day)
        labelled_df, _ = split_by_label(filter_to_day(clicks, target_day))
        model = ConversionModel.fit(
            checkpoint(attach_totals(labelled_df, totals)), settings
        )
        model.save(spark, f"{folder}/model")

    StoredOutput(spark, scorer_path).publish(write_artifacts)


def start_scoring(
    requests: DataFrame, scorer_path: str, table_path: str, every: str | None = None
) -> StreamingQuery:
    """Append each raw request's conversion probability to a table. Unseen ids count as missing."""
    spark = requests.sparkSession
    served_version = StoredTable(spark, table_path).marks.get(_SERVED_VERSION)
    scorer = StoredOutput(spark, scorer_path, version=served_version)
    [folder] = scorer.folders()
    snapshot = Snapshot(spark, f"{folder}/snapshot")
    dictionaries = snapshot.dictionaries.read()
    add_history = _make_history_transform(HistoryTotals(spark, f"{folder}/totals"))
    model = ConversionModel.load(spark, f"{folder}/model")

    def score_batch(
        batch_df: DataFrame, table: StoredTable, metadata: CommitMetadata
    ) -> None:
        encoded_df = checkpoint(encode_ids(batch_df, dictionaries, join=lookup_batch))
        scores_df = model.score(add_history(encoded_df))
        table.append(
            scores_df.select(ID, TIME, SCORE),
            {**metadata, _SERVED_VERSION: scorer.version},
        )

    cleaned_df = clean_clicks(requests, snapshot.utc_offset_hours)
    return start_foreach_batch(cleaned_df, table_path, score_batch, every=every)


def _make_history_transform(totals: HistoryTotals) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds the history features to a micro-batch."""
    return partial(
        attach_totals, totals=totals.read(), spec=totals.spec, join=lookup_batch
    )
