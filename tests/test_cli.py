"""End-to-end tests for every CLI command, from argument parsing to output on disk."""

import pytest

from tests.support import (
    EPOCH,
    assert_same_rows,
    make_envelope,
    write_landing_file,
    run_duckdb_query,
    collect_rows,
)
from tickloom.cli import build_parser, main
from tickloom.cli.options import get_trigger_interval, get_topic
from tickloom.plans import consuming, feeds, live, parsing, pricing
from tickloom.schemas import ENVELOPES_SCHEMA
from tickloom.sources.tick_table import TickTable

TOPIC_ARGS = "--broker DATA/envelopes.parquet"
FRAMES_ARGS = "--frames DATA/raw_frames.parquet"
BATCHES_ARGS = "--batches DATA/tick_batches.parquet"
VIEW_ARGS = "--folder WORK/view --checkpoint WORK/progress"
UNCONFIRMED_SQL = (
    f"FROM ({live.STREAM_UNCONFIRMED_SENDS_SQL}) WHERE topic = 'market_data'"
)


@pytest.fixture
def cli(spark, awkward_dir, tmp_path):
    """Provide a command runner that expands the DATA and WORK path placeholders and returns any output."""

    def run(command):
        output_dir = tmp_path / f"result{len(list(tmp_path.glob('result*')))}"
        argv = (
            command.replace("DATA", awkward_dir).replace("WORK", str(tmp_path)).split()
        )
        main([*argv, "--output", str(output_dir)])
        return spark.read.parquet(str(output_dir)) if output_dir.exists() else None

    return run


def read_stored_ticks(spark, tmp_path, table_name):
    return TickTable.named(spark, table_name, str(tmp_path)).read()


def test_separate_produce_and_consume_commands_match_system_command(
    spark, cli, awkward_dir, tmp_path
):
    (tmp_path / "shared").write_text(
        f"--broker={tmp_path}/topic\n--reports={tmp_path}/reports\n"
    )
    for feed in ["crypto", "stock"]:
        cli(
            f"produce {feed} @WORK/shared {FRAMES_ARGS} --checkpoint WORK/{feed} --log-sends"
        )
    cli(
        "consume @WORK/shared --layout by-header --compact "
        "--table apart.ticks --warehouse WORK --checkpoint WORK/consumer"
    )
    cli(
        f"system {FRAMES_ARGS} --broker WORK/other --reports WORK/reports "
        "--table joint.ticks --warehouse WORK --checkpoint WORK/system"
    )
    expected = run_duckdb_query(awkward_dir, feeds.FEEDS_TO_TICK_TABLE_SQL)
    for table_name in ["apart.ticks", "joint.ticks"]:
        assert_same_rows(read_stored_ticks(spark, tmp_path, table_name), expected)


def test_recovery_commands(spark, cli, awkward_dir, tmp_path):
    target_args = "--table back.ticks --warehouse WORK --reports WORK/reports"
    offsets_args = "--offsets DATA/saved_offsets.parquet"
    progress_df = cli(
        f"resume {TOPIC_ARGS} {offsets_args} {target_args} --checkpoint WORK/resume"
    )
    assert_same_rows(
        progress_df,
        run_duckdb_query(awkward_dir, consuming.RESUME_PAST_LOST_OFFSETS_SQL),
    )
    cli(
        f"catch-up --landed DATA/envelopes.parquet --limit 300 {target_args} --checkpoint WORK/backlog"
    )
    expected = run_duckdb_query(awkward_dir, consuming.TOPIC_TO_TICK_TABLE_SQL)
    assert_same_rows(read_stored_ticks(spark, tmp_path, "back.ticks"), expected)


def test_table_lifecycle(spark, cli, awkward_dir, tmp_path):
    table_args = "--table life.ticks --warehouse WORK"
    load_args = f"--landed DATA/envelopes.parquet {table_args} --reports WORK/reports"
    inserted_df = cli(f"backfill {load_args} --label first")
    assert_same_rows(
        inserted_df, run_duckdb_query(awkward_dir, consuming.TOPIC_TO_TICK_TABLE_SQL)
    )
    repaired_df = cli(f"repair {load_args} --label second")
    assert_same_rows(
        repaired_df, run_duckdb_query(awkward_dir, parsing.DEAD_LETTER_REPAIR_SQL)
    )
    cli(f"sink {BATCHES_ARGS} {table_args} --reports WORK/reports --checkpoint WORK/s")
    ticks = collect_rows(read_stored_ticks(spark, tmp_path, "life.ticks"))
    assert set(
        collect_rows(run_duckdb_query(awkward_dir, consuming.WRITE_TICKS_SQL))
    ) < set(ticks)

    low_price_df = cli(f"read hot {table_args} --max-price 5")
    assert low_price_df.count() == sum(
        name == "hot" and price <= 5 for name, price, _ in ticks
    )
    downsampled_df = cli(f"thin {table_args} --into WORK/thin --full-days 1")
    assert sum(row["stands_for"] for row in downsampled_df.collect()) == len(ticks)

    cli(f"compact {table_args}")
    cli(f"retract {table_args} --labels DATA/tick_reviews.parquet")
    bad_ticks_sql = (
        "SELECT name, price, ts FROM tick_reviews GROUP BY ALL HAVING bool_and(is_bad)"
    )
    ticks = set(ticks).difference(
        collect_rows(run_duckdb_query(awkward_dir, bad_ticks_sql))
    )
    cli(f"compact {table_args} --into life.compact")
    cli("replay --table life.compact --warehouse WORK --broker WORK/topic --label all")
    cli(
        "backfill --landed WORK/topic --table life.copy --warehouse WORK "
        "--reports WORK/reports --label third"
    )
    replayable_ticks = [tick for tick in ticks if tick[0] != "timestamp"]
    assert_same_rows(read_stored_ticks(spark, tmp_path, "life.copy"), replayable_ticks)


@pytest.mark.parametrize(
    "command, sql",
    [
        (f"watch-topic bars {TOPIC_ARGS}", live.STREAM_MINUTE_BARS_SQL),
        (f"watch-topic closed-bars {TOPIC_ARGS}", live.STREAM_CLOSED_BARS_SQL),
        (
            f"watch-sends {TOPIC_ARGS} --deliveries DATA/delivery_reports.parquet",
            UNCONFIRMED_SQL,
        ),
        (f"watch-jumps {BATCHES_ARGS}", live.STREAM_PRICE_JUMPS_SQL),
        (f"watch-feeds {FRAMES_ARGS}", live.STREAM_FEED_HEALTH_SQL),
    ],
    ids=["bars", "closed-bars", "sends", "jumps", "feeds"],
)
def test_live_views_match_reference_sql(cli, awkward_dir, command, sql):
    view_df = cli(f"{command} {VIEW_ARGS}")
    assert_same_rows(view_df, run_duckdb_query(awkward_dir, sql))


def test_watch_breakouts_uses_history_table(spark, cli, awkward_dir, tmp_path):
    history_table = TickTable.named(spark, "past.ticks", str(tmp_path))
    history_table.merge(spark.read.parquet(f"{awkward_dir}/stored_ticks.parquet"))
    view_df = cli(
        f"watch-breakouts {TOPIC_ARGS} --table past.ticks --warehouse WORK {VIEW_ARGS}"
    )
    assert_same_rows(
        view_df, run_duckdb_query(awkward_dir, live.STREAM_RANGE_BREAKOUTS_SQL)
    )


def test_read_missing_table_fails_without_creating_files(cli, tmp_path):
    with pytest.raises(SystemExit, match="no table absent.ticks"):
        cli("read hot --table absent.ticks --warehouse WORK")
    assert not list(tmp_path.iterdir())


def test_run_executes_built_in_job(cli, awkward_dir):
    latest_prices_df = cli("run latest_prices --data DATA")
    assert_same_rows(
        latest_prices_df, run_duckdb_query(awkward_dir, pricing.LATEST_PRICES_SQL)
    )


def test_consume_parses_vendor_layout_from_field_paths(spark, cli, tmp_path):
    message = '{"d": {"rows": [{"s": "A", "p": 2}]}, "timestamp": 0}'
    write_landing_file(
        tmp_path / "topic", ENVELOPES_SCHEMA, [make_envelope(0, message)]
    )
    cli(
        "consume --broker WORK/topic --layout trade --vendor d.rows,s,p --table vendor.ticks "
        "--warehouse WORK --checkpoint WORK/progress --reports WORK/reports"
    )
    assert collect_rows(read_stored_ticks(spark, tmp_path, "vendor.ticks")) == [
        ("A", 2.0, EPOCH)
    ]


def test_kafka_rate_limit_scales_with_partitions_and_trigger_interval(spark):
    args = build_parser().parse_args(
        "consume --broker kafka://broker.example:9092 --partitions 8 --every 2.5 "
        "--table market.ticks --checkpoint c --reports r".split()
    )
    options = get_topic(spark, args).reader_options("latest")
    assert options["kafka.bootstrap.servers"] == "broker.example:9092"
    assert (options["maxOffsetsPerTrigger"], get_trigger_interval(args)) == (
        "1000",
        "2500 milliseconds",
    )
