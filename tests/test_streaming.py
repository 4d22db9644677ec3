"""Tests that streaming jobs match batch results regardless of batch boundaries, arrival order and restarts."""

import datetime
import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, input_file_name

from caskwork.catalog import QUERIES
from caskwork.storage.table_set import TableSet
from caskwork.streaming import queries, quotes, sales
from caskwork.streaming import sql as streaming_sql
from caskwork.streaming.runner import read_parquet_stream, watch_folder
from tests.support.builders import (
    SALES_HEADER,
    csv_line,
    make_line_rows,
    make_quote_line,
    read_rows,
    make_sale,
    make_table_df,
    write_table,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.expected import BRUTE_FORCE, run_sql
from tests.support.faults import stop_after_publish, stop_before_publish

STREAMING_JOBS = [
    name for name, query in QUERIES.items() if query.__module__ == queries.__name__
]
STREAMING_TABLES = (
    "liquor_lines",
    "sales_csv_lines",
    "quote_json_lines",
    "sales_archives",
)


@pytest.fixture(scope="module")
def interrupted(spark, awkward_dir, tmp_path_factory):
    """Return a future for each job's result after three out-of-order input batches and two injected failures."""
    data_dir = tmp_path_factory.mktemp("deliveries")
    for table in ("strength_lookup", "crime_csv_lines"):
        shutil.copy(f"{awkward_dir}/{table}.parquet", data_dir)

    def write_batch(batch_index):
        for table in STREAMING_TABLES:
            (data_dir / f"{table}.parquet").mkdir(exist_ok=True)
            write_table(
                data_dir / f"{table}.parquet/{batch_index}.parquet",
                table,
                read_rows(awkward_dir, table)[batch_index::3],
            )

    def run_all_jobs():
        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(QUERIES[name], spark, str(data_dir))
                for name in STREAMING_JOBS
            }

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            queries, "scratch_path", lambda _, purpose: f"{data_dir}/out/{purpose}"
        )
        write_batch(0)
        run_all_jobs()
        write_batch(1)
        for inject_failure in (stop_before_publish, stop_after_publish):
            with inject_failure():
                for future in run_all_jobs().values():
                    with pytest.raises(StreamingQueryException, match="Stopped"):
                        future.result()
        write_batch(2)
        return run_all_jobs()


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_interrupted_stream_matches_batch_result(interrupted, awkward_dir, name):
    sql = getattr(streaming_sql, name.upper(), None)
    expected = run_sql(awkward_dir, sql) if sql else BRUTE_FORCE[name](awkward_dir)
    assert_same_rows(interrupted[name].result(), expected)


def test_late_quote_updates_later_rows_without_rewriting_earlier_months(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()

    def ingest_batch(batch_name, *closes):
        lines = [
            make_quote_line("A", datetime.date(2020, month, day), close)
            for month, day, close in closes
        ]
        write_table(
            tmp_path / f"in/{batch_name}.parquet",
            "quote_json_lines",
            make_line_rows({batch_name: [*lines, "cut"]}),
        )
        stream_df = read_parquet_stream(spark, f"{tmp_path}/in", "quote_json_lines")
        history_df = quotes.maintain_drawdown_history(stream_df, f"{tmp_path}/out", n=3)
        return [row[2] for row in sorted(collect_rows(history_df))], TableSet(
            spark, f"{tmp_path}/out"
        )

    drawdowns, tables_before = ingest_batch(
        "first", (1, 1, 400), (2, 1, 200), (4, 1, 100), (9, 20, 50), (10, 1, 50)
    )
    assert drawdowns == [-75, -75, -50]
    drawdowns, tables_after = ingest_batch("late", (9, 10, 20))
    assert drawdowns == [-75, -90, -50, 0]
    unchanged_paths = set(tables_before.paths("history")) & set(
        tables_after.paths("history")
    )
    assert sorted(path[-5:-3] for path in unchanged_paths) == ["01", "02", "04"]
    assert tables_after.read("rejected_lines").count() == 2


def test_late_quote_in_long_history_rewrites_only_months_with_affected_windows(
    spark, tmp_path
):
    def ingest_batch(batch_name, closes):
        lines = [make_quote_line(symbol, day, close) for symbol, day, close in closes]
        write_table(
            tmp_path / f"quote_json_lines.parquet/{batch_name}.parquet",
            "quote_json_lines",
            make_line_rows({batch_name: lines}),
        )
        stream_df = read_parquet_stream(
            spark, f"{tmp_path}/quote_json_lines.parquet", "quote_json_lines"
        )
        return quotes.maintain_drawdown_history(stream_df, f"{tmp_path}/out"), TableSet(
            spark, f"{tmp_path}/out"
        )

    (tmp_path / "quote_json_lines.parquet").mkdir()
    dates = [
        datetime.date(2018, 1, 1) + datetime.timedelta(offset) for offset in range(1826)
    ]
    weekdays = [day for day in dates if day.weekday() < 5]
    _, tables_before = ingest_batch(
        "first", [(symbol, day, 10 + day.day) for symbol in "AB" for day in weekdays]
    )
    history_df, tables_after = ingest_batch(
        "late", [("A", datetime.date(2018, 3, 10), 99)]
    )
    rewritten_paths = {*tables_before.paths("history")} - {
        *tables_after.paths("history")
    }
    assert sorted(path[-10:-3] for path in rewritten_paths) == ["2018-03", "2018-04"]
    assert_same_rows(
        history_df, collect_rows(QUERIES["rolling_drawdown"](spark, str(tmp_path)))
    )
    assert tables_after.read("monthly_counts").count() == 120


def test_empty_input_dir_produces_empty_tables(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert sales.keep_category_counts(
        watch_folder(spark, f"{tmp_path}/in"), f"{tmp_path}/counts"
    ).isEmpty()
    assert sales.import_download_stream(
        watch_folder(spark, f"{tmp_path}/in"), f"{tmp_path}/sales"
    ).isEmpty()


def test_running_job_processes_new_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    destination = f"{tmp_path}/counts"

    def write_batch_and_wait(batch_id):
        staging_file = tmp_path / "draft.csv"
        staging_file.write_text(f"{SALES_HEADER}\n{csv_line(make_sale())}\n")
        staging_file.rename(tmp_path / f"in/{batch_id}.csv")
        deadline = time.monotonic() + 120
        while TableSet(spark, destination).notes.get("last_batch") != batch_id:
            assert time.monotonic() < deadline and not job.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            sales.keep_category_counts,
            watch_folder(spark, f"{tmp_path}/in"),
            destination,
            "1 second",
        )
        try:
            write_batch_and_wait(0)
            write_batch_and_wait(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(job.result(), [("RUM", 2)])


def test_resume_fails_when_checkpoint_is_missing(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.notes["last_batch"] = 3
    tables.publish()
    with pytest.raises(ValueError, match="_checkpoint is gone"):
        sales.keep_category_counts(watch_folder(spark, str(tmp_path)), str(tmp_path))


def test_large_batch_deduplication_bounds_rows_per_task_regardless_of_shuffle_partitions(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    lines_df = session.range(450_000, numPartitions=1).crossJoin(
        make_table_df(session, "liquor_lines", [make_sale()])
    )
    lines_df.withColumn(
        "invoice_item_number", expr("string(id % 440000)")
    ).write.parquet(f"{tmp_path}/in")
    deduplicated_df = sales.maintain_distinct_sales(
        read_parquet_stream(session, f"{tmp_path}/in", "liquor_lines"),
        f"{tmp_path}/out",
    )
    rows_per_task = [
        row["count"]
        for row in deduplicated_df.groupBy(input_file_name()).count().collect()
    ]
    assert sum(rows_per_task) == 440_000 and max(rows_per_task) < 210_000
