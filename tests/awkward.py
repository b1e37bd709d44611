"""Small input tables full of edge cases that are rare or absent in the sample data.

All data is synthetic, and the malformed strings and files are intentional.
"""

import csv
import io
import json
import random
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

from gridmart.functions.periods import Calendar
from gridmart.model import INDICATORS, MACRO_MEASURES

LANDED_AT = datetime(2025, 3, 1, 5, 0, 0, 123456)
COUNTRY_NAMES = {
    "US": "Homeland",
    "AA": "Aria, Rep.",
    "BB": 'The "Free" Côte',
    "CC": "d'Isle & Co",
    "DD": "Flatland",
    "EE": "Two Levels",
    "FF": "Lineland",
    "GG": "Short",
}
FUEL_CODES = [
    dict(
        zip(
            ("fuel_type_id", "fuel_name", "fuel_category", "is_renewable", "is_core"),
            fuel,
        )
    )
    for fuel in (
        ("COL", "Coal", "Fossil", False, True),
        ("NUC", "Nuclear", "Nuclear", False, True),
        ("SUN", "Solar", "Renewable", True, True),
        ("BIO", "Biomass", "Renewable", True, False),
    )
]

_INVALID_NUMBERS = [None, "", " ", "NA", "N/A", "NaN", "NM", "..", "1,204.5"]
_INVALID_NUMBERS += ["1d", "2f", "0x1p3", "inf", "1e999", "\t5", "5\n", "٣"]
_VALID_NUMBERS = [
    "0",
    "-0",
    "1",
    "01",
    "1.0",
    "+.5",
    "5.",
    " 2.5 ",
    "-3.25",
    "2e+3",
    "1E-2",
    "0.1",
    "0.2",
    "-0.3",
    "1.005",
]
_VALID_PERIODS = [
    "2022-01",
    "2022-1",
    "2022-02",
    "2023-12",
    "2024-07",
    "2021-12",
    "2025-1",
] * 3
_INVALID_PERIODS = [
    None,
    "",
    "2022-13",
    "2022-00",
    " 2022-01",
    "2022-01\n",
    "2022-001",
    "2022",
    "2022M01",
    "2022-01-01",
]
_VALID_LABELS = ["2022M01", "2022M1", " 2022M02 ", "2022-03", "2023M02", "2024M12"] * 2
_VALID_LABELS += ["2022", "2023.0", " 2024 ", "2021", "2025M01"] * 2
_INVALID_LABELS = [
    None,
    "",
    "2022M13",
    "2022M0",
    "2022-1",
    "2022.5",
    "2022Q1",
    "Jan-2022",
    "2022m01",
    "\t2022",
]
_AREAS = ["US", "US", "US", "AA", "BB", "CC", "us", "US ", "", None, "AAAAA-01"]
_TEXTS = [
    "plain",
    "plain",
    "plain",
    None,
    "",
    ' "quoted", with \\ and\r\nbreaks\r ',
    "NA",
]


def economies(codes: Sequence[str] = tuple(COUNTRY_NAMES)) -> list[dict]:
    """Build economy rows, some with a missing region or income group."""
    regions = ["North", None, "South", ""]
    income_groups = ["High", "High", None]
    return [
        {
            "country_code": code,
            "country_name": COUNTRY_NAMES[code],
            "region": regions[i % 4],
            "income_group": income_groups[i % 3],
        }
        for i, code in enumerate(codes)
    ]


def indicator_files(contents: Mapping[str, str]) -> list[dict]:
    """Build one file row per indicator, with null content unless provided in `contents`."""
    return [
        {
            "file_id": file_id,
            "indicator": name,
            "file_name": f"{name}.csv",
            "content": contents.get(name),
        }
        for file_id, name in enumerate(INDICATORS, start=1)
    ]


def page(
    page_id: int,
    request_id: int,
    offset: int,
    records: list,
    total: object,
    **overrides: object,
) -> dict:
    """Build a raw API page row for a retail request with a page size of two."""
    body = json.dumps({"response": {"total": total, "data": records}})
    metadata = {
        "page_id": page_id,
        "request_id": request_id,
        "route": "retail",
        "page_offset": offset,
        "page_length": 2,
    }
    return {
        **metadata,
        "http_status": 200,
        "fetched_at": LANDED_AT,
        "body": body,
        **overrides,
    }


def make_workbook(
    sheets: Mapping[str, Sequence[Sequence]], inline: bool = False
) -> bytes:
    """Build an `.xlsx` file from grids of strings, numbers or None. Worksheet parts are numbered in reverse order."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings = []

    def render_cell(row: int, column: int, value: object) -> str:
        address = f"{chr(64 + column // 26) if column >= 26 else ''}{chr(65 + column % 26)}{row}"
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'
        if inline:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(
            f"<si><r><t>{escape(value[:2])}</t></r><r><t>{escape(value[2:])}</t></r><rPh><t>x</t></rPh></si>"
        )
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    sheets_xml = ""
    rels_xml = f'<Relationship Id="texts" Type="{rels_ns}/sharedStrings" Target="/xl/texts.xml"/>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for i, (name, grid) in enumerate(sheets.items()):
            part = f"worksheets/sheet{len(sheets) - i}.xml"
            rows_xml = "".join(
                f'<row r="{row}">{"".join(render_cell(row, column, value) for column, value in enumerate(values))}</row>'
                for row, values in enumerate(grid, start=1)
                if values
            )
            archive.writestr(
                f"xl/{part}",
                f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
            sheets_xml += f'<sheet name="{name}" sheetId="{i + 1}" r:id="s{i}"/>'
            rels_xml += (
                f'<Relationship Id="s{i}" Type="{rels_ns}/worksheet" Target="{part}"/>'
            )
        archive.writestr(
            "xl/texts.xml", f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>"
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
    return buffer.getvalue()


def _make_records(rng: random.Random, count: int, **choices: Sequence) -> list[dict]:
    rows = [
        {
            "record_id": record_id,
            "extracted_at": LANDED_AT + timedelta(days=rng.randrange(3)),
            **{name: rng.choice(values) for name, values in choices.items()},
        }
        for record_id in rng.sample(range(-5, 10 * count), count)
    ]
    return rng.sample(rows + rows[: count // 5], count + count // 5)


def _make_pages(rng: random.Random) -> list[dict]:
    def make_record() -> dict:
        fields = {
            "period": _VALID_PERIODS + _INVALID_PERIODS,
            "stateid": _AREAS,
            "location": _AREAS,
            "sectorName": _TEXTS,
        }
        fields |= {
            "sectorid": ["RES", "1", 1, "01", ""],
            "fueltypeid": ["COL", "BIO", "TOOLONG"],
            "extra": [[{"a": 1}]],
        }
        fields |= dict.fromkeys(
            ["sales", "price", "revenue", "generation"],
            _VALID_NUMBERS + _INVALID_NUMBERS + [7, -1.5, 2e9],
        )
        return {
            name: rng.choice(values)
            for name, values in fields.items()
            if rng.random() < 0.95
        }

    def choose_corruption(body: str) -> dict:
        bodies = [
            None,
            "",
            "[]",
            "null",
            body[:-1],
            body[: len(body) // 2],
            body + "}",
            body + body,
            f"[{body}]",
        ]
        bodies += [
            "{}",
            '{"response": null}',
            '{"response": "none"}',
            '{"response": {"data": []}}',
            f" {body}\n",
        ]
        return rng.choice(
            [
                {"http_status": None},
                {"http_status": 503},
                *({"body": variant} for variant in bodies),
            ]
        )

    pages = []
    page_ids = iter(rng.sample(range(5000), 5000))
    for request_id in range(90):
        route, size = rng.choice(["retail", "generation"]), rng.randrange(9)
        total = rng.choice(
            [size, size, str(size), f" {size}.0 ", size + 3, size - 2, None, "many"]
        )
        for offset in [
            *range(0, size + 3, 2),
            *rng.sample([1, 3, 40], rng.randrange(2)),
        ]:
            for _ in range(rng.choice([0, 2] + [1] * 10)):
                records = [
                    make_record()
                    for _ in range(min(rng.choice([1] + [2] * 8), size - offset))
                ]
                page_row = page(
                    next(page_ids), request_id, offset, records, total, route=route
                )
                page_row["fetched_at"] += timedelta(hours=rng.randrange(60))
                pages.append(
                    page_row
                    | (
                        choose_corruption(page_row["body"])
                        if rng.random() < 0.25
                        else {}
                    )
                )
    return pages + pages[::7]


def _make_wide_files(rng: random.Random) -> list[dict]:
    files = indicator_files(
        {
            "gdp": "",
            "industrial": "\N{BYTE ORDER MARK}",
            "unemployment": "period_raw,Homeland",
            "cpi": "\n\r\n",
        }
    )
    for file_id in range(10, 40):
        names = rng.choices(
            [*COUNTRY_NAMES.values(), " Homeland ", "homeland", "Unlisted", ""],
            k=rng.randrange(7),
        )
        cells = [
            text or ""
            for text in _VALID_NUMBERS * 2 + _INVALID_NUMBERS
            if "\n" not in (text or "")
        ]
        buffer = io.StringIO(newline="")
        line_ending = rng.choice(["\n", "\r\n"])
        buffer.write(
            rng.choice(["", "\N{BYTE ORDER MARK}"]) + rng.choice(["", line_ending])
        )
        writer = csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(["period_raw", *names])
        for _ in range(rng.randrange(12)):
            width = max(len(names) + rng.choice([0, 0, 0, -2, 1]), 0)
            writer.writerow(
                [
                    rng.choice(_VALID_LABELS + _INVALID_LABELS) or "",
                    *rng.choices(cells, k=width),
                ]
            )
            buffer.write(rng.choice(["", "", "", line_ending, " " + line_ending]))
        content = buffer.getvalue().removesuffix(rng.choice(["", line_ending]))
        files.append(
            {
                "file_id": file_id,
                "indicator": rng.choice(list(INDICATORS)),
                "file_name": "a.csv",
                "content": content,
            }
        )
    return files


def _make_stored_facts(rng: random.Random) -> dict[str, list[dict]]:
    """Build fact rows with noisy, constant, two-level, linear and short series. `year` is wrong in every row."""

    def generate_value(code: str, month: int, scale: float) -> float | None:
        patterns = {
            "DD": 0.1,
            "EE": 0.7 if month % 5 == 2 else 0.1,
            "FF": 0.25 * month + 1,
        }
        if code in patterns:
            return round(patterns[code] * scale, 5)
        noisy = round(rng.uniform(-1, 20) * scale, rng.choice([0, 2, 5]))
        return rng.choices([noisy, None, 0.0, 2.27225, -1.00005], [40, 3, 1, 1, 1])[0]

    facts = {"stored_retail": [], "stored_generation": [], "stored_macro": []}
    for code in [*COUNTRY_NAMES, "ZZ"]:
        for month, period in enumerate(Calendar("2021-09", "2024-12").periods):
            has_gap = code in ("AA", "BB", "ZZ") and rng.random() < 0.15
            if (
                has_gap
                or (code == "GG" and month > 3)
                or (code == "CC" and period.startswith("2023"))
            ):
                continue
            key = {"period": period, "country_code": code, "year": 1999}
            macro_measures = {
                name: generate_value(code, month, 10**i)
                for i, name in enumerate(MACRO_MEASURES)
            }
            facts["stored_macro"].append(
                {**key, **macro_measures, "country_name": COUNTRY_NAMES.get(code)}
            )
            for sector in (
                ["ALL", "RES", "COM", "IND"]
                + ["TRA"] * (code == "FF")
                + ["OTH"] * (code == "DD")
            ):
                retail_measures = {
                    name: generate_value(code, month, 3)
                    for name in (
                        "price_cents_kwh",
                        "retail_sales_mwh",
                        "revenue_million_usd",
                    )
                }
                facts["stored_retail"].append(
                    {**key, "sector_id": sector, **retail_measures, **macro_measures}
                )
            sums_to_zero = rng.random() < 0.1 or code == "GG"
            for fuel, amount in zip(
                [*FUEL_CODES[:3], {"fuel_type_id": "XX"}], [0.1, 0.2, -0.3, None]
            ):
                if sums_to_zero or code == "DD" or rng.random() < 0.8:
                    net_generation = (
                        amount if sums_to_zero else generate_value(code, month, 1)
                    )
                    facts["stored_generation"].append(
                        {**key, **fuel, "net_generation_mwh": net_generation}
                    )
    return facts


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table except the workbooks."""
    rng = random.Random(seed)
    periods = _VALID_PERIODS + _INVALID_PERIODS
    raw_numbers = _VALID_NUMBERS * 3 + _INVALID_NUMBERS
    stored_countries = [
        {**row, "country_id": 3 * i - 2} for i, row in enumerate(economies()) if i != 2
    ]
    return {
        "economies": economies(list(COUNTRY_NAMES)[:-1]),
        "fuel_codes": FUEL_CODES,
        "stored_countries": stored_countries,
        "api_pages": _make_pages(rng),
        "indicator_files": _make_wide_files(rng),
        "retail_records": _make_records(
            rng,
            1500,
            period=periods,
            stateid=_AREAS,
            sectorid=[
                "ALL",
                "RES",
                "RES",
                "IND",
                "TRA",
                "res",
                "IND ",
                "TOOLONG",
                "",
                None,
            ],
            sector_name=_TEXTS,
            state_description=_TEXTS[:4],
            sales=["1", "01", None],
            price=raw_numbers,
            revenue=["1.005", "1.005", "-3.25", "NM", "2e+3"],
        ),
        "generation_records": _make_records(
            rng,
            1500,
            period=periods,
            location=_AREAS,
            sectorid=["1", "1", "01", "1.0", " 1 ", "10e-1", "2", "11", "99", "", None],
            fueltypeid=["COL", "COL", "SUN", "BIO", "XYZ", "col", "TOOLONG", "", None],
            fuel_type_description=_TEXTS[:5],
            generation=raw_numbers,
            generation_units=["GWh", "GWh", None],
        ),
        "indicator_records": _make_records(
            rng,
            900,
            indicator=list(INDICATORS),
            period_raw=_VALID_LABELS + _INVALID_LABELS,
            country=[
                *list(COUNTRY_NAMES.values())[:5],
                "HOMELAND",
                "Homeland ",
                "",
                None,
            ],
            value=raw_numbers,
        ),
        **_make_stored_facts(rng),
    }
