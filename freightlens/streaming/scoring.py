"""Streaming transit time prediction for shipment records."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from freightlens.delivery.transit import FEATURES, PREDICTION, predict_transit_times
from freightlens.ml.supervised import Model
from freightlens.shipments.prepare import calendar_columns, fill_missing, place_columns
from freightlens.sources.streams import use_rocksdb_state_store, write_batches
from freightlens.streaming.stores import AppendStore
from freightlens.workspace import ScratchSpace, matching_paths


def score_records(model: Model, records: DataFrame, as_of: datetime) -> DataFrame:
    """Score each version of a shipment independently, in a stream or a batch."""
    return _score(model, _extract_features(records, as_of))


def get_prediction_store(spark: SparkSession, folder: str) -> AppendStore:
    """Return the table that ``start_scoring`` appends to in ``folder``."""
    return AppendStore(spark, f"{folder}/predictions")


def start_scoring(
    records: DataFrame,
    train_model: Callable[[], Model],
    as_of: datetime,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends exactly one prediction per record, even if duplicated or late.

    The first run trains the model and saves it next to the checkpoint. Later runs load it, so all
    predictions in the folder come from the same model.
    """
    spark = records.sparkSession
    checkpoint_path = f"{folder}/checkpoint"
    model_path = f"{folder}/model"
    if matching_paths(spark, checkpoint_path):
        model = Model.load(model_path)
    else:
        model = train_model()
        model.save(model_path)

    features_df = _extract_features(records, as_of)
    table = get_prediction_store(spark, folder)
    scratch = ScratchSpace(spark)
    table.create(_score(model, features_df).schema)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution in a stateful stream's session. The scratch table
        # is read back in the caller's session, where skewed joins with category codes can be split.
        table.append(
            _score(model, _deduplicate_new_records(scratch.put("received", batch_df))),
            batch_id,
        )

    # Streaming ``dropDuplicates`` sends all duplicates of a row to one task. A count is partially
    # aggregated before the shuffle, so each batch instead carries its rows and their running counts.
    counts = features_df.groupBy("record_id").agg(F.count("*").alias("times_seen"))
    combined_df = features_df.unionByName(counts, allowMissingColumns=True)
    with use_rocksdb_state_store(spark):
        return write_batches(
            combined_df, score_batch, checkpoint_path, output_mode="update", every=every
        )


def _extract_features(records: DataFrame, as_of: datetime) -> DataFrame:
    features_df = fill_missing(records, as_of).withColumns(
        place_columns() | calendar_columns()
    )
    return features_df.select("record_id", "shipment_id", "is_dated", *FEATURES.names)


def _score(model: Model, features_df: DataFrame) -> DataFrame:
    return predict_transit_times(model, features_df).select(
        "record_id", "shipment_id", PREDICTION
    )


def _deduplicate_new_records(batch_df: DataFrame) -> DataFrame:
    """Return one row per new record, that is, one whose batch count equals its running count."""
    is_data_row = F.isnull("times_seen")
    row = F.when(is_data_row, F.struct(*batch_df.drop("times_seen").columns))
    is_new = F.count_if(is_data_row) == F.max("times_seen")
    return (
        batch_df.groupBy("record_id")
        .agg(F.first(row, ignorenulls=True).alias("row"), is_new.alias("is_new"))
        .filter("is_new")
        .select("row.*")
    )
