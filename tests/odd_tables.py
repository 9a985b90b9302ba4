"""An input folder that is far dirtier than any real one. All of it is made up for the tests."""

import csv
import io
import itertools
import random
from collections.abc import Callable, Iterable
from pathlib import Path

from tests import made_up
from tests.made_up import FREE, HOTEL, RENTAL, VILLA

DIRTY_VALUES = [
    *(
        None,
        "",
        " ",
        "..",
        "12.7",
        "12.",
        " 12 ",
        "+12",
        "0012",
        "-12",
        "-0",
        "-7.5",
        "0",
        ".5",
    ),
    *(
        "12e3",
        "12,5",
        "12 (p)",
        "1 2",
        "1.2.3",
        "1.x",
        "+-1",
        "-",
        "0x1F",
        "1_0",
        "12L",
        "NaN",
    ),
    *(
        "12\t",
        "\t12",
        "12\n",
        "1\n2",
        "12\x7f",
        "١٢",
        "12\u00a0",
        "9223372036854775808",
        "9" * 40,
    ),
]
DIRTY_PERIODS = [
    *(
        None,
        "",
        " ",
        "2019-M03",
        "2019-Q0",
        "2019-Q5",
        "2019-q1",
        "2019Q1",
        "2019-Q",
        "-Q1",
    ),
    *(
        "2019-Q1 ",
        " 2024-Q2",
        "2024 ",
        "+2024-Q03",
        "02019-Q1",
        "2024.5-Q1.9",
        "2019 -Q 4",
    ),
    *(
        "2019-Q1-Q2",
        "-Q2x-Q1",
        "0019-Q1",
        " 999-Q1",
        "999 -Q2",
        "12019-Q1",
        "-2019-Q1",
        "abcd-Q1",
    ),
    *(
        "1500-Q2",
        "9999-Q4",
        "2019-Q-1",
        "2019-Q1\n",
        "201\t-Q1",
        "+201",
        "99999999999-Q1",
        "0024",
    ),
]
DIRTY_CODES = [
    None,
    "",
    " ",
    "_U",
    "_t",
    "_T ",
    "_T",
    "_O",
    "aa",
    "AA ",
    " t1",
    "a'b",
    "a/b=c",
    "É",
]
DIRTY_LABELS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "a,b",
        '"quoted"',
        'say "hi", twice',
        '""',
        '"',
        "#1",
        "null",
    ),
    *("two\nlines", "two\r\nlines", "return\r", "back\\", '\\"', "\\N", "e\u0301", "é"),
    *("\U0001f3dd", "～", "\ufeffmarked", "tab\there", "FEMALE"),
]

TERRITORIES = ["XT000001", "T1", "T2", "T3", "T4", "C3", "UNLISTED"]
COUNTRIES = ["AA", "BB", "CC", "_O", "_T"]
TYPES = [HOTEL, "HOTEL_ESTRELLAS_4", VILLA, RENTAL, FREE, "ACAMPADA", "_O", "_T"]
PERIODS = made_up.quarters(2018, 2025) + [str(year) for year in range(2018, 2026)]
RELEASE_DAYS = ["2024-04-01", "2024-04-15", "2024-10-01", "2025-07-01", "2026-01-01"]
# Hours from publication to arrival: boundary values for each lateness threshold the jobs use.
DELAY_HOURS = [-5, 0, 1, 17.99, 18, 24, 24.01, 168, 168.01, 3000]


def write_dirty_tables(folder: Path, seed: int = 7) -> str:
    """Write all input tables to `folder` and return its path."""
    rng = random.Random(seed)
    accommodation_rows = _generate_cube_rows(
        rng, made_up.stay, [(type_code,) for type_code in TYPES]
    )
    sex_age_pairs = itertools.product(["F", "M", "_T"], ["Y16T44", "Y_GE44", "_T"])
    income_measure_pairs = itertools.product(
        ["TRAMO_1", "TRAMO_4", "_T"], ["TURISTAS", "GASTO"]
    )
    return made_up.write_tables(
        folder,
        tourist_accommodations=accommodation_rows,
        tourist_age_sex=_generate_cube_rows(rng, made_up.person, sex_age_pairs),
        tourist_revenue=_generate_cube_rows(rng, made_up.income, income_measure_pairs),
        accommodation_releases=_generate_releases(rng),
        source_files=[
            _generate_file_copy(rng, file_id, accommodation_rows)
            for file_id in range(90)
        ],
        territories=_make_territories(),
        code_lists=_make_code_lists(),
    )


def _generate_cube_rows(
    rng: random.Random, make_row: Callable[..., dict], dimension_codes: Iterable[tuple]
) -> list[dict]:
    cells = itertools.product(TERRITORIES, COUNTRIES, PERIODS, dimension_codes)
    rows = [
        _corrupt_row(
            rng,
            make_row(
                rng.randrange(400), period, *codes, territory=territory, country=country
            ),
        )
        for territory, country, period, codes in cells
        if rng.random() < (0.15 if country == "CC" else 0.8)
    ]
    rows += rng.sample(rows, 200) + [rows[0]] * 300 + [{}, {}]
    rng.shuffle(rows)
    return rows


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    label_columns = [
        name.replace("_code", f"_{lang}") for name in row for lang in ("es", "en")
    ]
    replacements = dict.fromkeys([*label_columns, "notas_observacion"], DIRTY_LABELS)
    replacements |= {
        name: DIRTY_CODES
        for name in [*row, "estado_observacion_code"]
        if "_code" in name
    }
    replacements |= {"time_period_code": DIRTY_PERIODS, "obs_value": DIRTY_VALUES}
    corruption_rates = {"obs_value": 0.12, "time_period_code": 0.04}
    columns_to_corrupt = (
        name
        for name in replacements
        if rng.random() < corruption_rates.get(name, 0.015)
    )
    return row | {name: rng.choice(replacements[name]) for name in columns_to_corrupt}


def _generate_releases(rng: random.Random) -> list[dict]:
    def generate_record(record_id: int) -> dict:
        observation = made_up.stay(
            rng.choice([None, 0, 100, 100, 250, -300, 5000]),
            rng.choice(["2024-Q1", "2024-Q2", "2024", "2025-Q1", "2026-Q1"]),
            rng.choice([HOTEL, "HOTEL_ESTRELLAS_4", "ACAMPADA", "_T"]),
            territory=rng.choice(["T1", "T2", "NEW"]),
            country=rng.choice(["AA", "CC", "_T"]),
        )
        published = f"{rng.choice(RELEASE_DAYS)} 06:00"
        return made_up.make_release_record(
            record_id,
            published,
            _corrupt_row(rng, observation),
            rng.choice(DELAY_HOURS),
        )

    records = [
        generate_record(record_id)
        for record_id in [*range(-20, 700), 2**63 - 1, -(2**63)]
    ]
    records += rng.sample(records, 60) + [records[0]] * 200
    rng.shuffle(records)
    return records


def _generate_file_copy(
    rng: random.Random, file_id: int, accommodation_rows: list[dict]
) -> dict:
    invalid_payloads = [
        None,
        "",
        "\n",
        "\ufeff",
        "<html>Not found</html>",
        '"OBS_VALUE,x\n1,2',
    ]
    csv_text = (
        rng.choice(invalid_payloads)
        if rng.random() < 0.2
        else _generate_extract(rng, accommodation_rows)
    )
    file_name = rng.choice(
        [*(f"{index}.csv" for index in range(22)), "../up.csv", "1.CSV", ""]
    )
    origin = rng.choice(["fresh", "fresh", "backup", "mirror"])
    status = rng.choice([200, 200, 304, 399, 400, 503, None])
    dataset = rng.choice(["tourist_accommodations", "tourist_revenue"])
    file_record = made_up.copy(
        file_id, csv_text, file_name, origin, status, rng.choice([1, 2])
    )
    return file_record | {"dataset": dataset}


def _generate_extract(rng: random.Random, accommodation_rows: list[dict]) -> str:
    columns = [name for name, _ in made_up.SCHEMAS["tourist_accommodations"]]
    columns = rng.sample(columns, len(columns) - rng.choice([0, 0, 2]))
    header = [
        name.upper().replace("_ES", "#es").replace("_EN", "#en") for name in columns
    ]
    header = [rng.choice([name] * 20 + [f" {name} ", name.title()]) for name in header]
    header += rng.choice(
        [[], [], [], ["TERRITORIO"], ["A, B#en C", 'X"Y'], [""], ["", " "]]
    )
    rows = (
        [row.get(name) for name in columns]
        for row in rng.sample(accommodation_rows, 25)
    )
    lines = [_corrupt_line(rng, _format_csv_line(rng, fields)) for fields in rows]
    line_ending = rng.choice(["\n", "\r\n"])
    body = line_ending.join(
        [_format_csv_line(rng, header), *rng.choice([lines] * 9 + [[]])]
    )
    return rng.choice(["", "\ufeff"]) + body + rng.choice(["", line_ending, "\r"])


def _format_csv_line(rng: random.Random, fields: list[str | None]) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def _corrupt_line(rng: random.Random, line: str) -> str:
    return rng.choice(
        [line] * 12 + ["", " ", line[: rng.randrange(len(line))], f"{line},x"]
    )


def _make_territories() -> list[dict]:
    parents = {
        "XT000001": None,
        "T1": "XT000001",
        "MID": "XT000001",
        "T2": "MID",
        "T3": "D9",
    }
    parents |= {"T4": None, "D0": "T4"} | {
        f"D{level + 1}": f"D{level}" for level in range(9)
    }
    parents |= {"C0": "C1", "C1": "C2", "C2": "C0", "C3": "C2", "SELF": "SELF"}
    parents |= {"ORPHAN": "NOWHERE", "BLANK": "", "ALONE": None}
    residents = {"T1": 0, "T2": None, "T3": 250}
    return [
        made_up.make_territory(code, parent, residents.get(code, 100))
        for code, parent in parents.items()
    ]


def _make_code_lists() -> list[dict]:
    codes_by_dimension = {
        "PAIS_RESIDENCIA": ["AA", "BB", "_O", "_T"],
        "TIPO_ALOJAMIENTO": [
            type_code for type_code in TYPES if type_code != "ACAMPADA"
        ],
        "SEXO": ["F", "M", "_T", "CC"],
        "EDAD": ["Y16T44", "Y_GE44", "_T"],
        "NIVEL_INGRESOS": ["TRAMO_1", "TRAMO_4", "_T"],
        "MEDIDAS": ["TURISTAS", "GASTO"],
        "TERRITORIO": ["UNLISTED", "T1"],
    }
    areas = {"AA": "NORTH", "BB": "SOUTH", "CC": "NOT_A_COUNTRY"}
    return [
        {"dimension_name": dimension, "code": code, "area_code": areas.get(code)}
        for dimension, codes in codes_by_dimension.items()
        for code in codes
    ]
