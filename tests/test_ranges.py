"""Test that responses from a date-range endpoint are streamed in small blocks. All response bodies are synthetic."""

import datetime
import io

from pyspark.sql.functions import lit

from caskwork.sources.ranges import RangeSource, build_day_slices


def fetch(spark, open_url, source_count):
    day = datetime.date(2020, 1, 1)
    slices_df = build_day_slices(spark, day, day, 1).withColumn(
        "source_count", lit(source_count)
    )
    return RangeSource("made-up://sales", open_url).fetch(slices_df, ["number", "note"])


def test_large_response_is_read_in_small_blocks(spark):
    class SizeLimitedReader(io.BytesIO):
        def readinto(self, buffer):
            if len(buffer) > 2**20:
                raise ValueError(f"{len(buffer)} bytes were asked for at once")
            return super().readinto(buffer)

    df = fetch(
        spark,
        lambda url: SizeLimitedReader(
            b"number,note\n" + (b"1," + b"x" * 200 + b"\n") * 50_000
        ),
        50_000,
    )
    assert df.groupBy("number", "note").count().collect() == [("1", "x" * 200, 50_000)]


def test_record_spanning_multiple_blocks_is_read_intact(spark):
    notes = ["x" * 3_000_000, "short", 'a "line"\n' * 300_000, "last"]
    body = "number,note\n" + "\n".join(
        '{},"{}"'.format(i, note.replace('"', '""')) for i, note in enumerate(notes)
    )
    rows = fetch(spark, lambda url: io.BytesIO(body.encode()), len(notes)).collect()
    assert [row.note for row in sorted(rows)] == notes
