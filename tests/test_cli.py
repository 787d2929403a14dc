import pytest

from tests.support.compare import read_csv_folder
from tests.support.exports import csv_text, workbook_of
from tests.support.tables import make_line, write_tables
from tillroll.analytics.reports import REPORTS
from tillroll.cli import main
from tillroll.plans.catalog import JOBS
from tillroll.schema import RAW_COLUMNS


@pytest.fixture
def tillroll(spark, capsys):
    """Run a CLI command and return its exit code and combined stdout and stderr."""

    def run(*arguments):
        exit_code = main([str(argument) for argument in arguments], spark)
        return exit_code, "".join(capsys.readouterr())

    return run


@pytest.fixture
def exports(tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    lines = [
        make_line(description="CAFETIÈRE", quantity=2),
        make_line(stock_code="B", country="Peru"),
    ]
    (folder / "good.csv").write_bytes(csv_text(lines).encode("latin-1"))
    (folder / "bad.csv").write_text(csv_text([make_line()], RAW_COLUMNS[2:]))
    return folder


def test_report(tillroll, exports, tmp_path, caplog):
    output_dir = tmp_path / "out"
    options = "--encoding", "ISO-8859-1", "--home-country", "France"
    exit_code, output = tillroll("report", exports, output_dir, *options)
    assert exit_code == 0
    assert "CAFETIÈRE (units 2)" in output and "abroad: Peru (spend 2.50)\n" in output
    assert (output_dir / "answers.txt").read_text("utf-8") in output
    written_names = {path.name for path in output_dir.glob("[!.]*")}
    assert written_names == {*REPORTS, "answers.txt", "overview.txt", "input_files"}
    assert (
        "UnitPrice | double | 2" in caplog.text
        and "monthly_sales | 1 | 2023-01" in caplog.text
    )
    assert "Read 2 rows from 1 files" in caplog.text and "Input schema" in caplog.text
    assert "bad.csv lacks InvoiceNo, StockCode" in caplog.text


def test_report_explains_invalid_input_and_writes_no_report(
    tillroll, exports, tmp_path
):
    (exports / "unpriced.csv").write_text(csv_text([make_line(unit_price="tbc")]))
    (exports / "bare.csv").write_text("")
    (exports / "vacant").mkdir()
    expected_errors = {
        "vacant": "Neither a workbook nor a CSV file",
        "absent.csv": "No input found",
        "bad.csv": "lacks InvoiceNo, StockCode",
        "unpriced.csv": "No line with a readable price",
        "ba*.csv": "bare.csv lacks Country, CustomerID",
    }
    for name, error in expected_errors.items():
        exit_code, output = tillroll("report", exports / name, tmp_path / "out")
        assert exit_code == 1 and error in output
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["input_files"]
    _, input_files = read_csv_folder(tmp_path / "out" / "input_files")
    assert [record[3] for record in input_files] == [
        "refused"
    ] * 2 and "bad.csv lacks" in output


def test_report_prefers_workbook_over_csv_with_same_name(tillroll, exports, tmp_path):
    (exports / "Year 1.xlsx").write_bytes(workbook_of([make_line(unit_price=100)]))
    (exports / "Year 1.csv").write_text(csv_text([make_line(unit_price=1000)]))
    (exports / "cut off.xlsx").write_bytes(b"")
    exit_code, output = tillroll("report", exports, tmp_path / "out", "--brief")
    assert exit_code == 0 and "Revenue from sales: 107.50" in output
    _, input_files = read_csv_folder(tmp_path / "out" / "input_files")
    assert sorted((record[0], record[3], record[-1]) for record in input_files) == [
        ("csv", "loaded", "7.5"),
        ("csv", "refused", ""),
        ("csv", "superseded", ""),
        ("workbook", "loaded", "100.0"),
        ("workbook", "refused", ""),
    ]


def test_validate(tillroll, exports):
    exit_code, output = tillroll("validate", exports, "--schema")
    assert (
        exit_code == 0
        and "bad.csv" in output
        and "timestamp" in output
        and "Peru" in output
    )
    assert tillroll("validate", exports, "--strict")[0] == 1
    assert tillroll("validate", exports / "good.csv", "--strict")[0] == 0


def test_load_stores_exports_as_history_for_downstream_jobs(
    tillroll, exports, tmp_path
):
    exit_code, output = tillroll(
        "load", exports, tmp_path / "data", "--encoding", "latin1"
    )
    assert exit_code == 0 and "Stored 2 lines" in output
    assert "CAFETIÈRE" in tillroll("run", "product_dim", tmp_path / "data")[1]


def test_convert_processes_only_workbooks(tillroll, exports, tmp_path):
    (exports / "lines.xlsx").write_bytes(workbook_of([make_line()] * 3))
    exit_code, output = tillroll("convert", exports, tmp_path / "out")
    assert exit_code == 0 and "Wrote 3 lines" in output
    assert read_csv_folder(tmp_path / "out" / "refused_workbooks")[1] == []


def test_run_passes_parameters_and_saves_result(tillroll, tmp_path):
    write_tables(
        tmp_path, lines=[make_line(country=name) for name in ("Chile", "Peru", "Spain")]
    )
    options = (
        "--set",
        "home=Chile",
        "--set",
        "n=1",
        "--output",
        tmp_path,
        "--save",
        "csv",
    )
    assert tillroll("run", "top_countries_excl_home", tmp_path, *options)[0] == 0
    assert read_csv_folder(tmp_path / "results" / "top_countries_excl_home")[1] == [
        ["Peru", "2.5"]
    ]


@pytest.mark.parametrize(
    "options", [("--set", "m=1"), ("--set", "n=few"), ("--save", "csv")]
)
def test_run_rejects_invalid_options(tillroll, tmp_path, options):
    with pytest.raises(SystemExit, match="2"):
        tillroll("run", "top_countries_excl_home", tmp_path, *options)


def test_list_describes_every_job(tillroll):
    _, output = tillroll("list")
    assert [row.split()[0] for row in output.splitlines()] == list(JOBS)
