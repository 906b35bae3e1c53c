"""Small versions of the standard tables that cover many edge cases.

All stations, readings and corrupted values are synthetic.
"""

import datetime as dt
import math
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import NAN, day

TEXT = pa.string()
FLOATS = pa.list_(pa.float32())
INF = math.inf
ELEMENT_FIELDS = [
    name + suffix
    for name in ("prcp", "tmax", "tmin", "tavg", "snwd")
    for suffix in ("", "_attributes")
]
FILE_SCHEMA = {"file_path": TEXT, "body": TEXT}
TABLE_SCHEMAS = {
    "observations": {
        "line_id": pa.int64(),
        **dict.fromkeys(["station", "obs_date"], TEXT),
        **dict.fromkeys(["latitude", "longitude", "elevation"], pa.float64()),
        **dict.fromkeys(["station_name", *ELEMENT_FIELDS], TEXT),
    },
    "station_files": FILE_SCHEMA,
    "daily_updates": {
        "update_id": pa.int64(),
        "issued_at": pa.timestamp("us"),
        **dict.fromkeys(["station", "obs_date", "prcp", "tmax", "tmin", "tavg"], TEXT),
    },
    "prepared_series": {
        "item_id": TEXT,
        "split": TEXT,
        "start_ts": pa.timestamp("us"),
        "target": FLOATS,
        "feat_static_cat": pa.list_(pa.int64()),
        "feat_static_real": FLOATS,
    },
    "forecast_paths": {"item_id": TEXT, "sample_id": pa.int64(), "sample_path": FLOATS},
    "saved_models": {
        "model_name": TEXT,
        "lag_days": pa.int32(),
        "weight": pa.float64(),
    },
    "run_metadata": FILE_SCHEMA,
}

EDGE_CASE_NUMBERS = [
    "+45",
    "87.",
    ".5",
    "1e2",
    "1.5E2",
    "25   ",
    "-0",
    "007",
    "-9999",
    "-1",
    "-2",
    "",
    "   ",
    None,
    "nan",
    "inf",
    "1d",
    "7f",
    "12,5",
    "T",
    "0x1F",
    "1 2",
    "\t5",
    "5\n",
    "1e999",
    "−12",
    "٣",
]
INVALID_DATES = [
    None,
    "",
    "2021-02-30",
    "2021-2-3",
    "20210203",
    " 2021-02-03",
    "2021-02-03 ",
    "2021-02-03\n",
    "2021-02-03T00",
    "0000-01-01",
    "2021-13-01",
    "2021-02",
    "+021-02-03",
]


def write_tables(folder: Path, **tables: list) -> str:
    """Write all standard tables from dict or tuple rows; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            r if isinstance(r, dict) else dict(zip(schema, r))
            for r in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), folder / f"{name}.parquet"
        )
    return str(folder)


def write_empty_tables(folder: Path) -> str:
    return write_tables(folder)


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    reports = _generate_reports(rng)
    series = _generate_series(rng)
    observations = [
        row | {"line_id": 3 * index - 100} for index, row in enumerate(reports)
    ]
    return write_tables(
        folder,
        observations=rng.sample(observations, len(observations)),
        station_files=_generate_station_files(reports, rng),
        daily_updates=_generate_updates(rng),
        prepared_series=series,
        forecast_paths=_generate_paths(sorted({row[0] for row in series}), rng),
        saved_models=[
            ("b", 1, 0.6),
            ("b", 7, 0.3),
            ("b", 1093, 0.1),
            ("B", 1, 0.6),
            ("B", 7, 0.3),
            ("B", 1093, 0.1),
            ('it\'s "yearly"', 365, 1.0),
            ("month", 29, -0.2),
            ("month", 30, 0.5),
            ("month", 31, 0.7),
        ],
        run_metadata=list(_METADATA.items()),
    )


def generate_temperature(date: dt.date, rng: random.Random) -> float:
    return (
        12 - 11 * math.cos(date.toordinal() * 2 * math.pi / 365.2425) + rng.gauss(0, 3)
    )


def generate_station_reports(
    station: str | None, dates: Iterable[dt.date], rng: random.Random
) -> list[dict]:
    """Generate valid raw reports for one station."""
    reports = []
    for date in dates:
        tmax_tenths = round(10 * generate_temperature(date, rng))
        reports.append(
            {
                "station": station,
                "obs_date": date.isoformat(),
                "latitude": 40.0 + date.year % 7,
                "longitude": -3.25,
                "elevation": 120.5,
                "station_name": f'MILL "{date.year}", Ø',
                "prcp": f"{rng.choice([0, 0, 0, 3, 12, 80]):5d}",
                "tmax": f"{tmax_tenths:5d}",
                "tmax_attributes": ",,E",
                "tmin": f"{tmax_tenths - rng.randint(40, 120):5d}",
                "tavg": f"{tmax_tenths - 40:5d}",
            }
        )
    return reports


def _generate_reports(rng: random.Random) -> list[dict]:
    def make_reports(
        station, n_days, date_filter=lambda date: True, start="2019-01-01", **overrides
    ):
        dates = filter(date_filter, (day(offset, start) for offset in range(n_days)))
        return [
            report | overrides
            for report in generate_station_reports(station, dates, rng)
        ]

    def corrupt_values(reports, fraction):
        for report in reports:
            for element in ("prcp", "tmax", "tmin", "tavg"):
                if rng.random() < fraction:
                    report[element] = rng.choice(EDGE_CASE_NUMBERS)
        return reports

    return [
        *make_reports(
            "GAPS", 1600, lambda date: rng.random() < 0.6 and date.day % 28 > 3
        ),
        *make_reports(
            "CENTURY", 1500, lambda date: 4 < date.day < 26, start="1898-01-01"
        ),
        *make_reports(
            "LONG", 4500, lambda date: rng.random() < 0.97 and date.year != 2025
        ),
        *make_reports("NO_JULY", 1100, lambda date: date.month != 7),
        *corrupt_values(
            make_reports("NO_SUMMER", 1100, lambda date: not 5 <= date.month <= 9), 0.02
        ),
        *make_reports(
            "ONLY_TMAX", 400, prcp=None, tmin=None, tavg=None, elevation=None
        ),
        *make_reports("ONLY_TMAX", 1, start="2020-03-01", tmax="9000", tmin=None),
        *make_reports("SHORT", 364),
        *make_reports("SHORT_RESENT", 200),
        *make_reports("SHORT_RESENT", 200),
        *make_reports("EDGE", 365),
        *make_reports("edge", 61),
        *make_reports("EDGE ", 60),
        *make_reports("", 370, station_name=None, latitude=None),
        *make_reports("\U0001f326", 366),
        *make_reports("Ａ", 366),
        *make_reports("ONE_DAY", 1),
        *make_reports("THREE_KNOTS", 9, lambda date: date.day % 4 == 1),
        *make_reports("FOUR_KNOTS", 31, lambda date: date.day in (1, 3, 17, 31)),
        *make_reports("STUCK", 380, tmax="  125", prcp="   -5"),
        *corrupt_values(make_reports("DIRTY", 700), 0.2),
        *corrupt_values(make_reports("DIRTY", 300), 0.2),
        *make_reports("FLOOD", 400) * 12,
        *make_reports(None, 400),
        *[
            report | {"obs_date": invalid_date}
            for invalid_date in INVALID_DATES
            for report in make_reports("EDGE", 1)
        ],
        *make_reports("UNDATED", 3, obs_date="unknown"),
        *make_reports(None, 1, obs_date=None, tmax="T"),
    ]


def format_csv(reports: list[dict], header: list[str], line_ending: str = "\n") -> str:
    """Format reports as CSV text with the given header, quoting every non-null field."""
    columns = [
        {"DATE": "obs_date", "NAME": "station_name"}.get(h, h.lower()) for h in header
    ]
    rows = [header, *[[report.get(column) for column in columns] for report in reports]]
    quoted = [
        ["" if v is None else '"' + str(v).replace('"', '""') + '"' for v in r]
        for r in rows
    ]
    return "".join(",".join(row) + line_ending for row in quoted)


def _generate_station_files(
    reports: list[dict], rng: random.Random
) -> list[tuple[str, str]]:
    columns = ["STATION", "DATE", "LATITUDE", "LONGITUDE", "ELEVATION", "NAME"]
    columns += [name.upper() for name in ELEMENT_FIELDS]
    single_line_reports = [
        r for r in reports if not any("\n" in str(value) for value in r.values())
    ]
    paths = [
        "a.csv",
        "B.csv",
        "latest/with space.csv",
        "latest/_hidden.csv",
        ".dot/x.csv",
        "a+b%20c#1.csv",
        "deep/er/Ø.csv",
        "12:30.csv",
        "packed.csv.gz",
        "year=2020/[x]*.txt",
        "../up.csv",
        "bare",
    ]
    files = []
    for index, path in enumerate(paths):
        omitted = (["TAVG"], ["PRCP", "NAME"], [])[index % 3]
        header = [
            name for name in rng.sample(columns, len(columns)) if name not in omitted
        ] + ["WSF2"]
        body = format_csv(
            single_line_reports[index :: len(paths)],
            header,
            "\r\n" if index % 2 else "\n",
        )
        files.append(
            (path, "\ufeff" * (index % 4 == 1) + body.removesuffix("\n" * (index == 4)))
        )
    ragged_header = "STATION,DATE,tmax,TMAX,LATITUDE"
    ragged_csv = f'{ragged_header}\n\nR,2020-01-01,1,2,x,extra\r\n\r\nR\n \n"",,\nR,2020-01-02,,"3"\n{ragged_header}'
    return [
        *files,
        ("ragged.csv", ragged_csv),
        ("empty.csv", ""),
        ("latest/empty.csv", ""),
        ("header_only.csv", "STATION,DATE\r\n"),
        ("header_unended.csv", '"STATION","DATE"'),
    ]


def _generate_updates(rng: random.Random) -> list[tuple]:
    stations = ["GAPS", "SHORT", "EDGE", "EDGE", "NEW", "", None]
    messages = []
    for update_id in rng.sample(range(-50, 2000), 700):
        issued_at = dt.datetime(2020, 1, 1) + dt.timedelta(
            hours=rng.randrange(0, 2000, 23)
        )
        date = issued_at.date() - dt.timedelta(rng.choice([0, 1, 1, 2, 5, 70, 300]))
        raw_date = (
            date.isoformat() if rng.random() < 0.93 else rng.choice(INVALID_DATES)
        )
        values = [
            (
                rng.choice(EDGE_CASE_NUMBERS)
                if rng.random() < 0.2
                else str(rng.randint(-90, 200))
            )
            for _ in range(4)
        ]
        messages.append((update_id, issued_at, rng.choice(stations), raw_date, *values))
    retraction = (
        5000,
        dt.datetime(2021, 5, 1),
        "NO_JULY",
        "2019-03-01",
        None,
        None,
        None,
        None,
    )
    invalid_message = (
        5001,
        dt.datetime(2021, 5, 2, 23, 59),
        None,
        None,
        None,
        None,
        None,
        None,
    )
    messages += [*messages[:60], retraction, invalid_message]
    return rng.sample(messages, len(messages))


def _generate_series(rng: random.Random) -> list[tuple]:
    start = dt.datetime(2019, 12, 25, 23, 30)

    def make_values(length, missing_rate=0.0):
        temperatures = (
            round(generate_temperature(day(t, "2019-12-25"), rng), 1)
            for t in range(length)
        )
        return [
            rng.choice([None, NAN]) if rng.random() < missing_rate else value
            for value in temperatures
        ]

    lengths = [
        0,
        1,
        29,
        30,
        31,
        37,
        59,
        60,
        61,
        89,
        90,
        91,
        120,
        395,
        1182,
        1183,
        1184,
        4300,
    ]
    targets = {f"LENGTH_{length}": make_values(length) for length in lengths} | {
        "HOLES": make_values(800, missing_rate=0.3),
        "NOTHING": make_values(200, missing_rate=1),
        "NO_TRUTH": make_values(170) + make_values(30, missing_rate=1),
        "NO_PAST": make_values(100, missing_rate=1) + make_values(30),
        "OLD_PAST": make_values(40) + make_values(1300, missing_rate=1),
        "NO_PAIRS": [
            None if t % 2 else value for t, value in enumerate(make_values(160))
        ],
        "CONSTANT": [12.5] * 300,
        "ZERO": [0.0] * 300,
        "": make_values(160)[:-1] + [NAN],
        "\U0001f326": make_values(100),
        "Ａ": make_values(100),
    }
    static_cats = [None, [], [None], [None, 4], [3, 4], [-1], [7], [7], [10**12]]
    static_reals = [
        None,
        [],
        [1.0, 2.0],
        [1.0, NAN, 3.0],
        [1.0, None, 3.0],
        [INF, 2.0, -999.9],
        [1.0] * 4,
    ]
    rows = []
    for index, (item_id, target) in enumerate(reversed(targets.items())):
        static_cat = static_cats[index] if index < len(static_cats) else [index]
        static_real = (
            static_reals[index - 4]
            if 4 <= index < 4 + len(static_reals)
            else [45.0, 10.0, 200.0]
        )
        for split, holdout_days in (("train", 60), ("validation", 30), ("test", 0)):
            split_target = target[: max(len(target) - holdout_days, 0)]
            rows.append((item_id, split, start, split_target, static_cat, static_real))
    valid_values = make_values(150)
    static_features = ([2], [45.0, 10.0, 200.0])
    return [
        *rows,
        ("LONE", "validation", start, valid_values, *static_features),
        (
            "APART",
            "train",
            start - dt.timedelta(500),
            valid_values[:90],
            *static_features,
        ),
        ("APART", "test", start, [99.0, *valid_values[1:]], *static_features),
        ("NULL_OR_NAN", "train", start, [None, *valid_values[:89]], *static_features),
        (
            "NULL_OR_NAN",
            "validation",
            start,
            [NAN, *valid_values[:119]],
            *static_features,
        ),
        (
            "NULL_OR_NAN",
            "test",
            start - dt.timedelta(hours=1),
            [NAN, *valid_values[:149]],
            *static_features,
        ),
    ]


def _generate_paths(item_ids: list[str], rng: random.Random) -> list[tuple]:
    def make_path(length=30):
        return [round(rng.gauss(10, 6), 1) for _ in range(length)]

    invalid_paths = [
        [],
        make_path(29),
        make_path(31),
        *[[value, *make_path(29)] for value in (NAN, None, INF, -INF)],
    ]
    rows = [("ZERO", sample_id, [0.0] * 30) for sample_id in range(3)]
    for index, item_id in enumerate(
        [*(item_id for item_id in item_ids if item_id != "ZERO"), "UNKNOWN"]
    ):
        paths = [
            make_path() for _ in range((5, 1, 2, 100, 8, 0, 7)[index % 7])
        ] + invalid_paths
        rows += [(item_id, sample_id, values) for sample_id, values in enumerate(paths)]
    rows += rows[::3]
    return rng.sample(rows, len(rows))


_METADATA = {
    "dataset/metadata.txt": "target_column=TMIN\nfreq=D\nprediction_length=30\n",
    "model/metadata.txt": "freq=1D\r\nprediction_length=007\r\nlags_sequence=[ 1,2 , 30 ]\r\n",
    "empty.txt": "",
    "_odd name.cfg": "  target_column=A=B\t\nfreq = D\nFREQ=D\nno pair\n=\nlags_sequence=[]",
    "repeated.txt": "prediction_length=5\nfreq=D\nprediction_length=five\ntarget_column=",
    "zero.txt": "freq=D\nprediction_length=0\nlags_sequence=[1,]",
    "large.txt": "freq=W\nprediction_length=1234567890\nlags_sequence=[1234567890]",
    "signed.txt": "freq= D\nprediction_length=+3\nlags_sequence=[-1]\ntarget_columns=X",
    "spaced.txt": "freq=\nprediction_length= 3\nlags_sequence=[1 2]",
}
