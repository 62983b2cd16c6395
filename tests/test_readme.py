import re
from pathlib import Path

from ledgerloom.jobs import JOBS, LOADERS
from tests.workbooks import read_workbook, sheet_to_text_rows

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_readme_lists_every_job():
    assert [name for name in JOBS | LOADERS if f"| `{name}` |" not in README] == []


def test_readme_new_report_example_writes_expected_workbook(spark, tmp_path):
    [example] = [
        code
        for code in re.findall(r"(?s)```python\n(.*?)```", README)
        if "budgets" in code
    ]
    (tmp_path / "landing" / "budgets").mkdir(parents=True)
    export_csv = 'Owner,Account,Measure Names,Measure Values\nLee,007,Budget,"1,000"\nAll,All,Budget,"1,000"\n'
    (tmp_path / "landing" / "budgets" / "export.csv").write_text(export_csv)
    exec(example.replace('"/', f'"{tmp_path}/'), {"spark": spark})
    [path] = (tmp_path / "reports" / "budgets").iterdir()
    assert sheet_to_text_rows(read_workbook(path.read_bytes())["Budget"]) == [
        ["Account", "Budget"],
        ["007", "1000.00"],
    ]
