"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.models.network import MODEL_KINDS
from lapsewatch.models.store import load_network, read_networks
from lapsewatch.models.training import TrainingConfig
from lapsewatch.operators.preparation import FittedPreprocessor
from lapsewatch.operators.quality import audit_policies
from lapsewatch.operators.rebalancing import RebalancingConfig
from lapsewatch.plans.backtest import backtest
from lapsewatch.plans.evaluate import evaluate_scores
from lapsewatch.plans.features import build_feature_table
from lapsewatch.plans.horizons import HORIZONS, compare_horizons
from lapsewatch.plans.ingest import ingest_extracts
from lapsewatch.plans.model_selection import select_model, train_and_rank
from lapsewatch.plans.profile import profile_extracts, profile_table
from lapsewatch.plans.risk import (
    CALLED_SHARE,
    load_risk_model,
    score_policies,
    write_call_list,
)
from lapsewatch.plans.settings import TrainingJobConfig
from lapsewatch.plans.upsert import FeatureStore, RecordStore
from lapsewatch.session import build_session
from lapsewatch.sources.replay import FILES_PER_BATCH, Arrivals
from lapsewatch.sources.tables import write_table
from lapsewatch.streaming.extracts import ExtractLoader
from lapsewatch.streaming.job import StreamingJob
from lapsewatch.streaming.monitors import FeedQualityMonitor, ScoreMonitor
from lapsewatch.streaming.records import (
    LatestRecordsJob,
    MonthlyChurnJob,
    PaymentHistoryJob,
)
from lapsewatch.streaming.risk import RiskScoringJob

STREAMING_JOBS = {
    "extracts": ExtractLoader,
    "records": LatestRecordsJob,
    "churn": MonthlyChurnJob,
    "history": PaymentHistoryJob,
    "feed-quality": FeedQualityMonitor,
    "scores": ScoreMonitor,
}

_EXTRACTS_HELP = "a CSV extract, or a folder of them"
_RECORDS_HELP = "Parquet table of policy records"
_MODEL_HELP = "folder of a saved model"
_INFER_HELP = "load whichever columns the files deliver, instead of the standard ones"
_PARQUET_HELP = f"the input is a {_RECORDS_HELP} instead"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job and print its summary, if any."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lapsewatch").setLevel(logging.INFO)
    summary_df = args.job(spark or build_session(args.master), args)
    if summary_df is not None:
        summary_df.show(100, truncate=False)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV extracts into a typed table and quarantine malformed rows."""
    records_df, quarantine_df = ingest_extracts(
        spark, args.input, args.output, args.infer_columns
    )
    return (
        records_df.selectExpr("'accepted' AS lines")
        .union(quarantine_df.select("reason"))
        .groupBy("lines")
        .count()
    )


def _run_profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write profiling reports for raw data."""
    if args.parquet:
        return profile_table(spark.read.parquet(args.input), args.output)
    return profile_extracts(spark, args.input, args.output)


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count duplicate, missing and late months for each policy."""
    audit_df = write_table(
        audit_policies(spark.read.parquet(args.input)), args.output, "policy_audit"
    )
    return audit_df.drop("pol_num").groupBy().sum()


def _run_features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the feature table and print the feature names in order."""
    _, preprocessor = build_feature_table(spark.read.parquet(args.input), args.output)
    print(*preprocessor.model_inputs, sep="\n")


def _run_train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train, rank, explain and save churn models."""
    config = TrainingJobConfig(
        kinds=tuple(dict.fromkeys(args.models)),
        infer_columns=args.infer_columns,
        steps=args.steps,
        horizon=args.horizon,
        test_share=args.test_share,
        by_policy=args.by_policy,
        seed=args.seed,
        rebalancing=RebalancingConfig(seed=args.seed),
        training=TrainingConfig(
            args.epochs, args.batch_size, seed=args.seed, shard_rows=args.shard_rows
        ),
    )
    if args.parquet:
        selection = train_and_rank(spark.read.parquet(args.input), args.output, config)
    else:
        selection = select_model(spark, args.input, args.output, config)
    return selection.ranking.orderBy("model_rank")


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the latest risk score for each policy using a saved model."""
    score_policies(spark.read.parquet(args.input), args.model, args.output)


def _run_calls(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a call list of the active policies most likely to lapse next."""
    features_df, network = load_risk_model(spark.read.parquet(args.input), args.model)
    write_call_list(features_df, network, args.output, args.share)


def _run_evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the leaderboard, campaign report, lift table and curves for logged scores."""
    return evaluate_scores(
        spark.read.parquet(args.input), args.output
    ).leaderboard.orderBy("model_rank")


def _run_backtest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Backtest each recent quarter with a model trained only on earlier quarters."""
    return backtest(spark.read.parquet(args.input), args.output, args.quarters)


def _run_horizons(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare churn model performance across prediction horizons."""
    return compare_horizons(
        spark.read.parquet(args.input), args.output, args.horizons
    ).orderBy("horizon")


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge feed messages into the stored records and refresh their history features."""
    feature_store = FeatureStore(RecordStore(spark, args.output), args.output)
    if args.history:
        feature_store.records.load(spark.read.parquet(args.history))
    changes_df = feature_store.records.merge(spark.read.parquet(args.input))
    feature_store.refresh()
    return changes_df.groupBy("change").count()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream new files from a directory, resuming where the last run stopped."""
    source = Arrivals(args.input, args.files_per_batch)
    _run_streaming_job(
        STREAMING_JOBS[args.kind](spark, source, args.output), args.every
    )


def _run_rescore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the feed and rescore each policy whose records change."""
    if args.model:
        model_artifacts = load_network(spark, args.model), FittedPreprocessor.load(
            spark, args.model
        )
    else:
        model_artifacts = (
            read_networks(spark.read.parquet(args.weights), [args.kind])[args.kind],
            None,
        )
    source = Arrivals(args.input, args.files_per_batch)
    _run_streaming_job(
        RiskScoringJob(
            spark,
            source,
            args.output,
            spark.read.parquet(args.history),
            *model_artifacts,
        ),
        args.every,
    )


def _run_streaming_job(job: StreamingJob, trigger_interval: str | None) -> None:
    if trigger_interval:
        job.start(processingTime=trigger_interval)
        job.spark.streams.awaitAnyTermination()
    else:
        job.catch_up()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lapsewatch", description="Find the insurance policies most likely to lapse."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: Callable, input_help: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input", help=input_help)
        subparser.add_argument("output", help="folder for the results")
        subparser.set_defaults(job=job)
        return subparser

    add_command("ingest", _run_ingest, _EXTRACTS_HELP).add_argument(
        "--infer-columns", action="store_true", help=_INFER_HELP
    )
    add_command("profile", _run_profile, _EXTRACTS_HELP).add_argument(
        "--parquet", action="store_true", help=_PARQUET_HELP
    )
    add_command("audit", _run_audit, _RECORDS_HELP)
    add_command("features", _run_features, _RECORDS_HELP)
    _add_training_options(add_command("train", _run_train, _EXTRACTS_HELP))
    add_command("score", _run_score, _RECORDS_HELP).add_argument(
        "--model", required=True, help=_MODEL_HELP
    )

    calls_parser = add_command("calls", _run_calls, _RECORDS_HELP)
    calls_parser.add_argument("--model", required=True, help=_MODEL_HELP)
    calls_parser.add_argument(
        "--share",
        type=Fraction,
        default=CALLED_SHARE,
        help="share of the live policies to list",
    )

    add_command(
        "evaluate", _run_evaluate, "Parquet table of model, sample_id, label and score"
    )
    add_command("backtest", _run_backtest, _RECORDS_HELP).add_argument(
        "--quarters", type=int, default=4
    )
    add_command("horizons", _run_horizons, _RECORDS_HELP).add_argument(
        "--horizons", type=int, nargs="+", default=HORIZONS
    )

    merge_parser = add_command("merge", _run_merge, "Parquet table of feed messages")
    merge_parser.add_argument("--history", help=f"{_RECORDS_HELP} to start from")

    stream_parser = _add_stream_options(
        add_command("stream", _run_stream, "folder in which files arrive")
    )
    stream_parser.add_argument("--kind", choices=STREAMING_JOBS, required=True)

    rescore_parser = _add_stream_options(
        add_command("rescore", _run_rescore, "folder in which feed files arrive")
    )
    rescore_parser.add_argument(
        "--history", required=True, help=f"{_RECORDS_HELP} to start from"
    )
    model_group = rescore_parser.add_mutually_exclusive_group(required=True)
    model_group.add_argument("--model", help=_MODEL_HELP)
    model_group.add_argument(
        "--weights", help="Parquet table of layers, for windows of the eight measures"
    )
    rescore_parser.add_argument(
        "--kind",
        choices=MODEL_KINDS,
        default="logistic",
        help="which model to take from --weights",
    )
    return parser


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    defaults = TrainingJobConfig()
    parser.add_argument("--parquet", action="store_true", help=_PARQUET_HELP)
    parser.add_argument("--infer-columns", action="store_true", help=_INFER_HELP)
    parser.add_argument(
        "--models", nargs="+", choices=MODEL_KINDS, default=defaults.kinds
    )
    parser.add_argument("--epochs", type=int, default=defaults.training.epochs)
    parser.add_argument(
        "--batch-size",
        type=int,
        default=defaults.training.batch_size,
        help="windows per update",
    )
    parser.add_argument(
        "--shard-rows",
        type=int,
        default=defaults.training.shard_rows,
        help="windows per task",
    )
    parser.add_argument(
        "--steps", type=int, default=defaults.steps, help="records per window"
    )
    parser.add_argument(
        "--horizon",
        type=int,
        default=defaults.horizon,
        help="records from a window to its label",
    )
    parser.add_argument("--test-share", type=Fraction, default=defaults.test_share)
    parser.add_argument(
        "--by-policy", action="store_true", help="hold out whole policies"
    )
    parser.add_argument("--seed", type=int, default=defaults.seed)


def _add_stream_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    parser.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )
    return parser
