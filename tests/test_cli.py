"""End-to-end tests that run the jobs through the CLI."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from lapsewatch.cli import main
from lapsewatch.models.store import load_network
from lapsewatch.schema import REQUIRED_COLUMNS
from tests import brute_force


@pytest.fixture
def extracts(small_dir, tmp_path) -> str:
    """Write the sample extracts as CSV files and return their directory."""
    extracts_dir = tmp_path / "extracts"
    extracts_dir.mkdir()
    for line in sorted(
        brute_force.read_rows(small_dir, "extract_lines"),
        key=lambda line: line["line_no"],
    ):
        with (extracts_dir / f"{line['file_id']}.csv").open(
            "a", encoding="utf-8"
        ) as file:
            print(line["raw_line"], file=file)
    return str(extracts_dir)


def test_trains_on_single_csv_with_inferred_columns(spark, tmp_path):
    # Synthetic policies with string IDs, months as full dates, no age or sum assured, and two extra columns.
    lines = [",".join(REQUIRED_COLUMNS).upper() + ",CHURN,No. calls,STATUS"]
    for policy in range(60):
        churned = policy % 4 == 0
        for month in range(12, 0, -1):
            calls = "NA" if month == 2 else 5 * churned + month % 2
            lines.append(
                f"P-{policy},2024-{month:02}-28,10,junk,0,0,0,1,{int(churned)},{calls},open"
            )
    (tmp_path / "book.csv").write_text("\n".join(lines))

    options = ["--infer-columns", "--models", "conv", "--epochs", "5"]
    main(["train", str(tmp_path / "book.csv"), str(tmp_path / "run"), *options], spark)
    features = load_network(spark, str(tmp_path / "run" / "models" / "conv")).features
    assert {"no. calls", "no. calls_miss"} <= set(features) and not {
        "status",
        "insured_age",
    } & set(features)
    label_months = pq.read_table(tmp_path / "run" / "windows" / "split=test")[
        "label_month"
    ].to_pylist()
    assert set(label_months) == {date(2024, month, 28) for month in range(7, 13)}
    (result,) = brute_force.read_report(tmp_path / "run" / "leaderboard")
    assert int(result["samples"]) == 60 * 6 // 5 and float(result["auc_roc"]) > 0.95


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("ingest {extracts} {out}", "lines"),
        ("profile {data}/policy_months.parquet {out} --parquet", "churn_rate_by_month"),
        ("audit {data}/policy_months.parquet {out}", "policy_audit"),
        ("features {data}/policy_months.parquet {out}", "features"),
        (
            "train {data}/policy_months.parquet {out} --parquet --models pooled --epochs 1",
            "leaderboard",
        ),
        ("evaluate {data}/model_scores.parquet {out}", "roc_curve"),
        ("backtest {data}/policy_months.parquet {out} --quarters 1", "backtest_scores"),
        (
            "horizons {data}/policy_months.parquet {out} --horizons 2 900",
            "horizon_scores",
        ),
        (
            "merge {feed} {out} --history {data}/policy_months.parquet",
            "history_features",
        ),
        ("stream {feed} {out} --kind churn", "monthly_churn"),
        (
            "rescore {feed} {out} --history {data}/policy_months.parquet --weights {data}/network_weights.parquet",
            "latest_risk",
        ),
    ],
    ids=lambda value: value.split()[0],
)
def test_job_writes_expected_output(
    spark, small_dir, extracts, tmp_path, command, written
):
    feed_dir = tmp_path / "feed"
    output_dir = tmp_path / "out"
    feed_dir.mkdir()
    shutil.copyfile(f"{small_dir}/policy_feed.parquet", feed_dir / "delivery.parquet")
    main(
        [
            arg.format(data=small_dir, extracts=extracts, feed=feed_dir, out=output_dir)
            for arg in command.split()
        ],
        spark,
    )
    assert list((output_dir / written).rglob("_SUCCESS"))
