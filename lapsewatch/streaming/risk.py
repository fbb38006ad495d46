"""Streaming job that rescores a policy whenever its records change."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import DataStreamWriter

from lapsewatch.functions.periods import is_valid_month
from lapsewatch.models.network import Network
from lapsewatch.operators.imputation import (
    FillValues,
    column_medians,
    apply_fills,
    finite_fill,
)
from lapsewatch.operators.preparation import FittedPreprocessor, derive_features
from lapsewatch.plans.risk import latest_risk
from lapsewatch.plans.upsert import RecordStore
from lapsewatch.runtime import checkpoint_table, run_in_parallel, with_join_hint
from lapsewatch.schema import (
    AMOUNT_COLUMNS,
    ATTRIBUTE_COLUMNS,
    KEY_COLUMNS,
    POLICY_FEED,
    RECORD_TYPES,
)
from lapsewatch.sources import files
from lapsewatch.sources.batches import KeyedTable
from lapsewatch.sources.replay import Arrivals
from lapsewatch.streaming.job import StreamingJob

_BYTES_PER_POLICY = 16


class RiskScoringJob(StreamingJob):
    """Maintains the current risk score of each policy updated by the feed.

    Pass a trained model together with its ``preprocessor``. Without one, the network uses the raw
    features, with missing amounts set to zero and missing attributes imputed with medians from
    ``history``. The history is persisted on the first run and reused on restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Arrivals,
        output: str,
        history: DataFrame,
        network: Network,
        preprocessor: FittedPreprocessor | None = None,
    ):
        super().__init__(spark, source, output)
        self.network = network
        self.preparation = preprocessor
        self.records = RecordStore(spark, output)
        schema = "pol_num bigint, end_record_id bigint, score double"
        self.scores = KeyedTable(
            spark, files.resolve_output_path(output, "latest_risk"), schema, ["pol_num"]
        )
        if preprocessor:
            available = derive_features(self.records.current())
            if missing_inputs := {*preprocessor.features, *preprocessor.flagged} - {
                *available.features,
                *available.may_lack,
            }:
                raise ValueError(
                    f"The feed does not deliver these inputs of the model: {', '.join(sorted(missing_inputs))}"
                )
        self.fills, _ = run_in_parallel(
            spark,
            [lambda: self._fitted_fills(history), lambda: self.records.load(history)],
        )

    def writers(self) -> list[DataStreamWriter]:
        return [
            self.each_batch(self.arriving(POLICY_FEED), "latest_risk", self._process)
        ]

    def result(self) -> DataFrame:
        return self.scores.read()

    def _fitted_fills(self, history: DataFrame) -> dict[str, FillValues]:
        if self.preparation:
            return self.preparation.fills
        path = files.resolve_output_path(self.output, "fills.json")
        if not files.exists(self.spark, path):
            fill_values = {
                name: finite_fill(medians)
                for name, medians in column_medians(history, ATTRIBUTE_COLUMNS).items()
            }
            files.publish_bytes(
                self.spark,
                path,
                json.dumps(
                    dict.fromkeys(AMOUNT_COLUMNS, FillValues(0.0, 0.0)) | fill_values
                ).encode(),
            )
        return {
            name: FillValues(*values)
            for name, values in json.loads(files.read_bytes(self.spark, path)).items()
        }

    def _process(self, feed_df: DataFrame, batch_id: int) -> None:
        """Rescore affected policies, deleting the score if a correction leaves too few records or no changed record."""
        self.records.merge(feed_df, batch_id)
        affected_policies_df = checkpoint_table(
            self.records.touched_policies(after=batch_id - 1).select("pol_num")
        )
        records_df = self.records.table.look_up(
            with_join_hint(
                affected_policies_df, _BYTES_PER_POLICY * affected_policies_df.count()
            )
        )
        if self.preparation:
            records_df = checkpoint_table(
                records_df.select("record_id", *RECORD_TYPES, "change")
            )
            features_df = self.preparation.apply(derive_features(records_df).rows)
        else:
            valid_df = records_df.filter(is_valid_month(col("year_month_trans")))
            records_df = checkpoint_table(
                valid_df.select(*KEY_COLUMNS, *self.network.features, "change")
            )
            features_df = apply_fills(records_df, self.fills)
        changed_policies_df = (
            records_df.filter("change <> 'kept'").select("pol_num").distinct()
        )
        scores_df = latest_risk(features_df, self.network).join(
            changed_policies_df, "pol_num"
        )
        updates_df = affected_policies_df.join(scores_df, "pol_num", "left").withColumn(
            "retired", isnull("end_record_id")
        )
        self.scores.upsert(updates_df, batch_id)
