from ledgerloom.sources import list_landing_files
from tests.support import assert_rows_equal


def test_directory_listing_includes_files_spark_ignores(spark, tmp_path):
    assert list_landing_files(spark, str(tmp_path)).count() == 0
    (tmp_path / "archive").mkdir()
    for name, content in {
        "é 1%20+.xlsx": b"x",
        "empty.xlsx": b"",
        "_draft.xlsx": b"x",
    }.items():
        (tmp_path / name).write_bytes(content)
    files_df = list_landing_files(spark, str(tmp_path)).select(
        "file_name", "file_bytes"
    )
    assert_rows_equal(
        files_df, [("é 1%20+.xlsx", b"x"), ("empty.xlsx", b""), ("_draft.xlsx", None)]
    )
