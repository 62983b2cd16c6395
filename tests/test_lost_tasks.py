"""Tests that tasks retried after failing partway through produce the same output.

Task retries require a dedicated SparkSession, so the job runs in a subprocess. Its executors can't
import the package, which also verifies that executor-side code is serialized with the tasks.
"""

import subprocess
import sys
from pathlib import Path

from tests.workbooks import read_workbook, sheet_to_text_rows

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])

from pyspark import TaskContext
from ledgerloom.operators import number_rows
from ledgerloom.session import build_session
from ledgerloom.sinks import Sheet, write_csv_files, write_workbooks

def die_once(batches):
    for number, batch in enumerate(batches):
        if number == 1 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        yield batch

def unreliable(df):
    return df.mapInArrow(die_once, df.schema)

spark = build_session("local[4,2]", {
    "spark.checkpoint.dir": sys.argv[2] + "/shared",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
})
rows = spark.range(900).selectExpr("if(id < 600, 'hot', 'cold') AS book", "id DIV 100 AS n")
numbered = unreliable(number_rows(unreliable(rows), ["n"], by=["book"]))
write_workbooks([Sheet("S", numbered, {"position": "No", "n": "N"})], sys.argv[2] + "/books")
records = numbered.selectExpr("book AS file_name", "position AS row_no", "array(string(n)) AS fields")
write_csv_files(records, sys.argv[2] + "/csv")
"""


def test_task_retries_do_not_lose_or_duplicate_rows(tmp_path):
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        str(Path(__file__).parents[1]),
        str(tmp_path),
    ]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 0 and "executor lost" in result.stderr, result.stderr[
        -2000:
    ]

    for workbook_name, ids in {"hot": range(600), "cold": range(600, 900)}.items():
        sheet = read_workbook(
            (tmp_path / "books" / f"{workbook_name}.xlsx").read_bytes()
        )["S"]
        assert sheet_to_text_rows(sheet)[1:] == [
            [str(position), str(n // 100)] for position, n in enumerate(ids, 1)
        ]
        assert (tmp_path / "csv" / workbook_name).read_text().split() == [
            str(n // 100) for n in ids
        ]
    assert (tmp_path / "shared").is_dir() and not list(
        (tmp_path / "shared").rglob("*.parquet")
    )
