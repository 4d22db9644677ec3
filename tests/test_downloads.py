"""Test that files and in-memory binary content import identically. The corrupt downloads are synthetic."""

import zipfile

import pytest

from caskwork.errors import BadInputError
from caskwork.plans.crime.downloads import import_workbooks, with_year_from_path
from caskwork.plans.ingest.bulk import import_downloads
from caskwork.sources import downloads
from caskwork.sources.downloads import read_downloads
from caskwork.streaming.runner import watch_folder
from caskwork.streaming.sales import import_download_stream
from tests.support.builders import SALES_HEADER, csv_line, make_df, make_sale, make_zip
from tests.support.compare import assert_same_rows

SALES_CSV = "\n".join(
    [SALES_HEADER, csv_line(make_sale("A")), csv_line(make_sale("B"))]
)
SOUND = make_zip(("a.csv", SALES_CSV))
BZIP2 = make_zip(("a.csv", SALES_CSV), compression=zipfile.ZIP_BZIP2)
FILES = {
    "sound é.zip": SOUND,
    "cut.zip": SOUND[:-30],
    "headless.zip": SOUND[40:],
    "bzip2.zip": BZIP2[:40] + bytes(20) + BZIP2[60:],
    "empty.zip": b"",
    "empty.csv": b"",
}
EXPECTED_LEDGER = [
    ("sound é.zip", "loaded", 2),
    ("cut.zip", "damaged", 0),
    ("headless.zip", "damaged", 0),
    ("bzip2.zip", "damaged", 0),
    ("empty.zip", "damaged", 0),
    ("empty.csv", "loaded", 0),
]


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in").mkdir()
    for name, content in FILES.items():
        (tmp_path / "in" / name).write_bytes(content)
    return tmp_path / "in"


def select_load_status(ledger_df):
    return ledger_df.selectExpr(
        "substring_index(path, '/', -1)", "status", "landed_lines"
    )


def test_files_and_inline_content_produce_same_ledger(spark, folder, tmp_path):
    inline_df = make_df(spark, FILES.items(), "path string, content binary")
    for i, downloads_df in enumerate([read_downloads(spark, str(folder)), inline_df]):
        assert_same_rows(
            select_load_status(
                import_downloads(downloads_df, f"{tmp_path}/{i}").read("ledger")
            ),
            EXPECTED_LEDGER,
        )


def test_streaming_ledger_matches_batch_even_when_only_an_empty_file_arrives(
    spark, folder, tmp_path
):
    import_download_stream(watch_folder(spark, str(folder)), f"{tmp_path}/out")
    (folder / "later.zip").touch()
    ledger_df = import_download_stream(
        watch_folder(spark, str(folder)), f"{tmp_path}/out"
    )
    assert_same_rows(
        select_load_status(ledger_df), [*EXPECTED_LEDGER, ("later.zip", "damaged", 0)]
    )


def test_storage_error_fails_job_unless_file_is_already_loaded(spark, folder, tmp_path):
    listing_df = read_downloads(spark, str(folder))
    listing_df = make_df(
        spark, map(tuple, listing_df.collect()), listing_df.schema.simpleString()
    )
    import_downloads(listing_df, f"{tmp_path}/first")
    (folder / "sound é.zip").unlink()
    assert import_downloads(listing_df, f"{tmp_path}/first").read("sales").count() == 2
    with pytest.raises(Exception, match="StorageError: cannot read"):
        import_downloads(listing_df, f"{tmp_path}/second")


def test_redownloaded_file_replaces_its_rows_unless_corrupt(spark, folder, tmp_path):
    zip_path = folder / "sound é.zip"
    for content, expected_count in [
        (SOUND, 2),
        (b"", 2),
        (make_zip(("a.csv", f"{SALES_CSV}\n{csv_line(make_sale('C'))}")), 3),
    ]:
        zip_path.write_bytes(content)
        tables = import_downloads(
            read_downloads(spark, str(zip_path)), f"{tmp_path}/out"
        )
        assert tables.read("sales").count() == expected_count
        assert_same_rows(
            select_load_status(tables.read("ledger")),
            [(zip_path.name, "loaded", expected_count)],
        )
    assert_same_rows(
        tables.read("attempts").select("status"),
        [("loaded",), ("damaged",), ("loaded",)],
    )


def test_empty_crime_download_fails_import(spark, tmp_path):
    (tmp_path / "district-2020.zip").touch()
    with pytest.raises(BadInputError, match="is damaged"):
        import_workbooks(
            with_year_from_path(read_downloads(spark, str(tmp_path))),
            "Veldora",
            f"{tmp_path}/out",
        )


def test_resolves_viewfs_mounts_and_rejects_unsupported_file_systems(
    spark, folder, tmp_path, monkeypatch
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.drops.link./in", folder.as_uri()
    )
    tables = import_downloads(
        read_downloads(spark, "viewfs://drops/in"), f"{tmp_path}/out"
    )
    assert_same_rows(select_load_status(tables.read("ledger")), EXPECTED_LEDGER)
    monkeypatch.delitem(downloads.STREAMING_SCHEMES, "file")
    with pytest.raises(ValueError, match="must be on one of the file systems"):
        read_downloads(spark, str(folder))
