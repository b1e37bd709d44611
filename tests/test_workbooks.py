"""Tests for the workbook jobs against plain Python reference implementations run on the source cell grids."""

import csv
import io
import random
import zipfile

import pytest

from gridmart.plans.ingest.workbooks import (
    convert_workbooks_to_csv,
    extract_country_row_workbooks,
    extract_period_row_workbooks,
)
from tests import awkward
from tests.support import assert_rows_equal, write_inputs

KNOWN_COUNTRY_NAMES = set(awkward.COUNTRY_NAMES.values())
COUNTRY_LABELS = [*sorted(KNOWN_COUNTRY_NAMES), " Homeland", "Unlisted", "", None]
PERIOD_LABELS = [
    "2022M01",
    "2023M12",
    2024,
    "2023.0",
    "note on 2022, revised",
    2021,
    "2025M01",
    "",
    None,
]
EXPECTED_CELL_VALUES = {
    1.5: 1.5,
    -2: -2.0,
    4e21: 4e21,
    " 7 ": 7.0,
    "..": None,
    'a "b",\nc': None,
    "": None,
    None: None,
}


def _make_truncated_sheet_workbook() -> bytes:
    """Build a deliberately corrupt workbook whose sheet XML is truncated after the first rows."""
    buffer = io.BytesIO()
    valid_zip = zipfile.ZipFile(
        io.BytesIO(
            awkward.make_workbook(
                {"monthly": [[None, "Homeland"], [2022, 1], [2023, 2]]}
            )
        )
    )
    with zipfile.ZipFile(buffer, "w") as corrupt_zip:
        for name in valid_zip.namelist():
            corrupt_zip.writestr(
                name, valid_zip.read(name)[: -40 if "worksheets" in name else None]
            )
    return buffer.getvalue()


# Synthetic file contents that cannot be parsed as workbooks.
UNREADABLE_WORKBOOKS = [
    None,
    b"",
    b"not a workbook",
    awkward.make_workbook({"a": [[1]]})[:-30],
    awkward.make_workbook({}),
    _make_truncated_sheet_workbook(),
]


def _make_random_grid(rng, column_labels, row_labels):
    width = rng.choice([0, 3, 5, 6, 30])
    data_rows = [
        [
            rng.choice(row_labels),
            *rng.choices(
                list(EXPECTED_CELL_VALUES), k=rng.choice([width, width, 1, width + 1])
            ),
        ]
        for _ in range(9)
    ]
    return [
        [rng.choice([None, "Homeland", "2022"]), *rng.choices(column_labels, k=width)],
        [],
        *data_rows[: rng.randrange(10)],
    ]


def _get_cell_text(row, col_idx):
    return (
        str(row[col_idx])
        if col_idx < len(row) and row[col_idx] not in (None, "")
        else None
    )


def _contains_target_year(text):
    return any(year in (text or "") for year in ("2022", "2023", "2024"))


@pytest.fixture(scope="module")
def books(tmp_path_factory):
    """Return the input directory and each readable file's selected (sheet name, grid), by layout and file ID."""
    rng = random.Random(11)
    files, sheets = [], {"period_rows": {}, "country_rows": {}}
    for file_id in range(80):
        layout = "period_rows" if file_id % 2 else "country_rows"
        if layout == "period_rows":
            grids = {
                name: _make_random_grid(rng, COUNTRY_LABELS, PERIOD_LABELS)
                for name in rng.sample(["annual", "Monthly", "monthly"], 2)
            }
        else:
            preamble = [["Title"], [], [None, None, *"abcdef"], list("abcde")][
                : rng.randrange(5)
            ]
            grids = {
                name: preamble + _make_random_grid(rng, PERIOD_LABELS, COUNTRY_LABELS)
                for name in ("Data", "monthly")
            }
        selected_sheet = (
            "monthly"
            if layout == "period_rows" and "monthly" in grids
            else next(iter(grids))
        )
        sheets[layout][file_id] = selected_sheet, grids[selected_sheet]
        files.append(
            (file_id, layout, awkward.make_workbook(grids, inline=rng.random() < 0.3))
        )
    files += [
        (100 + i, "period_rows", content)
        for i, content in enumerate(UNREADABLE_WORKBOOKS)
    ]
    files += [
        (200 + i, "country_rows", content)
        for i, content in enumerate(UNREADABLE_WORKBOOKS)
    ]
    rows = [
        {
            "file_id": workbook_id,
            "indicator": "cpi",
            "layout": layout,
            "file_name": "a",
            "content": data,
        }
        for workbook_id, layout, data in files
    ]
    return (
        write_inputs(
            tmp_path_factory.mktemp("books"),
            workbook_files=rows,
            economies=awkward.economies(),
        ),
        sheets,
    )


def _get_valid_columns(grid):
    column_indices = {}
    for col_idx, name in enumerate(grid[0]):
        if col_idx and name in KNOWN_COUNTRY_NAMES:
            column_indices.setdefault(name, col_idx)
    return column_indices


def _get_valid_rows(grid):
    target_year_rows = [
        (row_num, row)
        for row_num, row in enumerate(grid[1:], start=2)
        if _contains_target_year(_get_cell_text(row, 0))
    ]
    return [
        (row_num, row)
        for row_num, row in target_year_rows
        if any(_get_cell_text(row, i) for i in range(1, len(row)))
    ]


def test_extract_period_row_workbooks(spark, books, tmp_path):
    data_dir, sheets = books
    expected = [
        (
            file_id,
            "cpi",
            row_num,
            _get_cell_text(row, 0),
            name,
            EXPECTED_CELL_VALUES[row[col_idx]],
        )
        for file_id, (_, grid) in sheets["period_rows"].items()
        for row_num, row in _get_valid_rows(grid)
        for name, col_idx in _get_valid_columns(grid).items()
        if _get_cell_text(row, col_idx)
    ]
    assert len(expected) > 100
    assert_rows_equal(
        extract_period_row_workbooks(spark, data_dir, str(tmp_path)), expected
    )
    assert (tmp_path / "staging/period_rows_workbooks/indicator=cpi").is_dir()
    unreadable_df = spark.read.csv(
        str(tmp_path / "staging/unreadable_period_rows_workbooks"), header=True
    )
    assert sorted(int(row.file_id) for row in unreadable_df.collect()) == [
        100 + i for i in range(len(UNREADABLE_WORKBOOKS))
    ]


def test_extract_country_row_workbooks(spark, books):
    data_dir, sheets = books
    expected = []
    for file_id, (_, grid) in sheets["country_rows"].items():
        header = None
        for row_num, row in enumerate(grid, start=1):
            if header and _get_cell_text(row, 0) in KNOWN_COUNTRY_NAMES:
                columns = [
                    i
                    for i in range(1, len(header))
                    if _contains_target_year(_get_cell_text(header, i))
                ]
                values = {
                    i: EXPECTED_CELL_VALUES[row[i]] if i < len(row) else None
                    for i in columns
                }
                expected += [
                    (
                        file_id,
                        "cpi",
                        row_num,
                        i + 1,
                        _get_cell_text(header, i),
                        row[0],
                        values[i],
                    )
                    for i in columns
                ]
            non_empty_columns = [i for i in range(len(row)) if _get_cell_text(row, i)]
            if not header and len(non_empty_columns) > 5 and non_empty_columns[0] < 2:
                header = row
    assert len(expected) > 100
    assert_rows_equal(extract_country_row_workbooks(spark, data_dir), expected)


def test_conversion_writes_one_csv_per_readable_workbook_even_when_rerun(
    spark, books, tmp_path
):
    data_dir, sheets = books
    convert_workbooks_to_csv(spark, data_dir, str(tmp_path))
    report_df = convert_workbooks_to_csv(spark, data_dir, str(tmp_path))

    expected = [
        (100 + i, "unreadable", *[None] * 6) for i in range(len(UNREADABLE_WORKBOOKS))
    ]
    for file_id, (sheet, grid) in sheets["period_rows"].items():
        columns, rows = _get_valid_columns(grid), [
            row for _, row in _get_valid_rows(grid)
        ]
        period_range = (
            (_get_cell_text(rows[0], 0), _get_cell_text(rows[-1], 0))
            if rows
            else (None, None)
        )
        expected.append(
            (
                file_id,
                "converted",
                sheet,
                len(rows),
                len(columns),
                len(KNOWN_COUNTRY_NAMES) - len(columns),
                *period_range,
            )
        )
        [csv_path] = (tmp_path / "converted/workbooks").glob(
            f"indicator=*/file_id={file_id}/part-*"
        )
        with csv_path.open(newline="", encoding="utf-8") as csv_file:
            data_rows = [
                [_get_cell_text(row, i) or "" for i in (0, *columns.values())]
                for row in rows
            ]
            assert list(csv.reader(csv_file)) == [["period_raw", *columns], *data_rows]
    assert_rows_equal(report_df, expected)
    assert len(
        list((tmp_path / "converted/workbooks").glob("indicator=*/file_id=*"))
    ) == len(sheets["period_rows"])


@pytest.mark.parametrize(
    "job",
    [
        extract_period_row_workbooks,
        extract_country_row_workbooks,
        convert_workbooks_to_csv,
    ],
)
def test_jobs_return_rows_for_sample_input_and_no_rows_for_empty_input(
    spark, sample_dir, empty_dir, job
):
    assert job(spark, sample_dir).count() > 0
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("job", "layout", "across", "down"),
    [
        (
            extract_period_row_workbooks,
            "period_rows",
            sorted(KNOWN_COUNTRY_NAMES),
            2022,
        ),
        (
            extract_country_row_workbooks,
            "country_rows",
            [2022] * len(KNOWN_COUNTRY_NAMES),
            "Homeland",
        ),
    ],
)
def test_large_sheet_is_unpivoted_by_multiple_tasks(
    spark, tmp_path, many_partitions, job, layout, across, down
):
    grid = [
        ["label", *across],
        *([down, *[row_num] * len(across)] for row_num in range(2, 12_002)),
    ]
    workbook = {
        "file_id": 1,
        "indicator": "gdp",
        "layout": layout,
        "content": awkward.make_workbook({"a": grid}, inline=True),
    }
    staged_df = job(
        spark,
        write_inputs(
            tmp_path, workbook_files=[workbook], economies=awkward.economies()
        ),
    )
    assert (
        staged_df.count()
        == staged_df.where("value = sheet_row").distinct().count()
        == 12_000 * len(across)
    )
    assert len(staged_df.inputFiles()) > 1
