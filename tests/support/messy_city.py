"""Generate small input tables with far more edge cases than real data.

All data is synthetic, including the corrupted values. Values are sampled from short lists so
that ties, duplicates and near matches are common. The data is also skewed: one crash ID, one
intersection and one update each account for about a third of their table.
"""

from __future__ import annotations

import csv
import datetime
import io
import random

from roadledger.sources.datasets import (
    CRASHES,
    DATASETS,
    DATE,
    DECIMAL,
    ID,
    TIME,
    INTEGER,
    Dataset,
)
from tests.support.tables import day, parse_utc_timestamp

SKEWED_ID = 9_999_999_999
INT_MAX = 2**31 - 1

IDS = [None, -1, -65, 0, 2**63 - 1, -(2**63), 2**53 + 1, *range(2**32, 2**32 + 500)]
DAYS = [
    "1999-12-31",
    "2011-12-31",
    "2012-01-01",
    "2012-01-28",
    "2012-01-29",
    "2016-02-29",
    "2016-03-01",
    "2017-07-04",
    "2021-12-31",
    "2022-01-01",
    "2023-12-31",
    "2024-01-01",
]
TIMES = [
    None,
    "",
    "24:00:00",
    "8:05:00",
    "08:05",
    "08:05:00\n",
    " 08:05:00",
    "٠٨:05:00",
    "00:00:00",
    "00:05:00",
    "00:10:00",
    "00:10:01",
    "00:30:00",
    "01:00:00",
    "01:00:01",
    "12:00:00",
    "23:20:00",
    "23:30:00",
    "23:55:00",
    "23:59:59",
]
BOROUGHS = [
    None,
    None,
    None,
    "",
    "  ",
    "OLD TOWN",
    " old  town ",
    "Ærø",
    "ÆRØ",
    "\tDocks",
    "Docks",
]
STREETS = [
    None,
    " ",
    "MAIN STREET",
    "Main  Street ",
    "ELM RD",
    "Öl Weg",
    "𝒜 Way",
    "ｚ Way",
]
TYPES = [
    None,
    None,
    "",
    "Sedan",
    "SEDAN ",
    "sedn",
    "Other",
    "PASSENGER VEHICLE",
    "passenger vehicle ",
    "Station Wagon/Sport Utility Vehicle",
    "Vélo",
    "Bike",
    'van, "long"\nbed',
    "a\\",
    "x" * 3000,
]
FACTORS = [
    None,
    None,
    "",
    "Unspecified",
    " UNSPECIFIED",
    "Speeding",
    "speeding",
    "Ice",
    "Glare",
]
COUNTS = [None, -1, 0, 0, 0, 0, 1, 2, INT_MAX]
CENTRES = [(41.3, -52.2)] * 6 + [
    (0.0, 0.0),
    (-33.0, 179.999),
    (-33.0, -179.999),
    (89.999, 10.0),
]
EDGE_CASE_COORDINATES = [
    (None, None),
    (41.3, None),
    (0.0, 0.0),
    (-0.0, 0.0),
    (-0.0, 0.001),
    (0.0, 0.001),
    (float("nan"), -52.2),
    (41.3, float("inf")),
    (41.3, -201.5),
    (90.0, 180.0),
    (90.0, -170.0),
    (-90.0, 0.0),
    (-33.0, 180.0),
    (-33.0, -180.0),
]

RAW_TEXT = [
    None,
    "",
    "NA",
    "n/a",
    "#N/A N/A",
    " NA",
    "None",
    "two\r\nlines",
    *TYPES,
    *STREETS,
]
RAW_VALUES = {
    DATE: [
        None,
        "",
        "NaN",
        "soon",
        "13/01/2021",
        "02/30/2020",
        "2/29/2021",
        "00/00/0000",
        "1/2/21",
        "2021-1-2",
        "2021-01-02T24:00:00",
        "2021-01-02 10:00:00",
        "01/02/2021\n",
        "12/31/2011",
        "1/1/2024",
        "2/29/2016",
        " 01/01/2012 ",
        "2022-01-01",
        "2023-12-31T23:59:59",
        "7/4/2017",
        "2019-05-05T00:00:00.000",
        "12/31/2021",
        "03/01/2016",
        "2022-06-30",
    ],
    TIME: [
        None,
        "NULL",
        "24:00",
        "9:60",
        " 9:05",
        "9:05:00",
        "9:5",
        "09:05",
        "0:00",
        "23:59",
    ],
    INTEGER: [
        None,
        "nan",
        "two",
        "1,000",
        "1d",
        "0x1F",
        "Infinity",
        "99999999999",
        "2147483647.5",
        "1e999",
        "-2147483648",
        "0",
        "1.0",
        "2.5",
        "3.5",
        "-0.5",
        " 2 ",
        "+1",
        "1e1",
        ".5",
        "007",
    ],
    DECIMAL: [
        None,
        "<NA>",
        "41,3",
        "inf",
        "1e999",
        "1f",
        "41.3",
        " -52.2 ",
        "4.13E1",
        "0",
    ],
}


def tables(seed: int = 7, size: int = 900) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _CityDataGenerator(random.Random(seed))
    rows_by_table = {
        "crashes": generator.repeating(generator.crash, size),
        "vehicles": generator.repeating(generator.vehicle, size),
        "persons": generator.repeating(generator.person, size),
        "crash_updates": generator.updates(size // 2),
        "landed_files": [
            generator.landed_file(file_id) for file_id in range(size // 10)
        ],
        "load_requests": _build_load_requests(),
    }
    for dataset in DATASETS:
        rows_by_table[f"raw_{dataset.name}"] = generator.repeating(
            generator.raw, size // 2, dataset
        )
    rows_by_table["crashes"].append(
        {"collision_id": 77, "crash_date": day("2020-01-02"), "injured": 1}
    )
    rows_by_table["raw_crashes"].append(
        {
            "collision_id": 77,
            "crash_date": "1/2/2020",
            "number_of_persons_injured": "1.0",
        }
    )
    return rows_by_table


class _CityDataGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.pick = rng.choice

    def one_in(self, n: int) -> bool:
        return self.chance.randrange(n) == 0

    def repeating(self, row_factory, count: int, *args) -> list[dict]:
        rows = [row_factory(*args) for _ in range(count)]
        return rows + self.chance.choices(rows, k=count // 8)

    def stamp(self) -> dict:
        return {
            "collision_id": SKEWED_ID if self.one_in(3) else self.pick(IDS),
            "crash_date": day(self.pick(DAYS)),
            "crash_time": self.pick(TIMES),
        }

    def point(self) -> tuple:
        if self.one_in(5):
            return self.pick(EDGE_CASE_COORDINATES)
        stddev = self.pick([0, 1e-7, 2e-5, 2e-3, 1e-2])
        return tuple(
            coordinate + self.chance.gauss(0, stddev)
            for coordinate in self.pick(CENTRES)
        )

    def crash(self) -> dict:
        streets = (
            ["Main Street", "Elm Rd"]
            if self.one_in(3)
            else self.chance.choices(STREETS, k=2)
        )
        return {
            **self.stamp(),
            "borough": self.pick(BOROUGHS),
            "injured": self.pick(COUNTS),
            "killed": self.pick(COUNTS),
            **{
                f"vhc_{slot}_code": self.pick(TYPES)
                for slot in range(1, 5)
                if self.one_in(slot)
            },
            **{f"contr_f_vhc_{slot}": self.pick(FACTORS) for slot in range(1, 5)},
            **dict(zip(("latitude", "longitude"), self.point())),
            **dict(zip(("on_street_name", "cross_street_name"), streets)),
        }

    def vehicle(self) -> dict:
        return {
            "unique_id": self.pick(IDS[1:]),
            **self.stamp(),
            "vhc_type": self.pick(TYPES),
            "vhc_dmg": self.pick(
                [None, "Front Left", "REAR", "Back", "Left Side", "Underside"]
            ),
            "dr_sex": self.pick([None, "M", "F", "m"]),
            "dr_lic_status": self.pick([None, "Licensed", "Unlicensed", "unlicensed"]),
            "vhc_year": self.pick(
                [None, -INT_MAX, 1899, 1900, 2010, 2013, 2017, 2023, 20015]
            ),
            "vhc_occupants": self.pick([None, -1, 0, 100, 101]),
        }

    def person(self) -> dict:
        return {
            "unique_id": self.pick(IDS[1:]),
            **self.stamp(),
            "ejection": self.pick([None, "Ejected", "Not Ejected"]),
            "person_inj": self.pick(
                [None, "Injured", "Killed", "Unspecified", "injured"]
            ),
            "safety_equip": self.pick([None, "", "None", "Lap Belt"]),
            "person_type": self.pick(
                [None, "Occupant", "Occupant", "Pedestrian", "Bicyclist"]
            ),
            "age": self.pick([None, -971, -1, 0, 9, 10, 14, 15, 40, 65, 89, 120, 121]),
            "sex": self.pick([None, "M", "F", "U", "u"]),
        }

    def updates(self, count: int) -> list[dict]:
        rows = []
        for update_id in self.chance.sample(range(10 * count), count):
            offset_hours = self.pick(
                [-400_000.5, 0, 0, 23.9999, 24, *range(48, 2000, 97)]
            )
            base_row = self.pick(rows) if rows and self.one_in(2) else self.crash()
            overrides = {"injured": self.pick(COUNTS)} if self.one_in(3) else {}
            received_at = parse_utc_timestamp(
                "2023-12-01T00:00:00"
            ) + datetime.timedelta(hours=offset_hours)
            rows.append(
                {
                    **base_row,
                    **overrides,
                    "update_id": update_id,
                    "received_at": received_at,
                }
            )
        rows += [rows[0]] * (count // 2) + self.chance.choices(rows, k=count // 4)
        return self.chance.sample(rows, len(rows))

    def raw(self, dataset: Dataset) -> dict:
        row = {
            f.raw_name: self.pick(RAW_VALUES.get(f.type, RAW_TEXT))
            for f in dataset.fields
        }
        ids = {field.raw_name: self.pick(IDS[1:]) for field in dataset.fields_of(ID)}
        return {
            **row,
            **ids,
            "collision_id": self.stamp()["collision_id"],
            "remarks": "none",
        }

    def landed_file(self, file_id: int) -> dict:
        dataset = self.pick([CRASHES, *DATASETS])
        kind = self.pick([None, "c", "X"]) if self.one_in(10) else dataset.kind
        invalid_bodies = [
            None,
            "",
            "\ufeff",
            "\r\n\n",
            "<html><body>Gateway timeout</body></html>",
        ]
        body = self.pick(invalid_bodies) if self.one_in(8) else self.csv_text(dataset)
        return {
            "file_id": file_id,
            "kind": kind,
            "landed_at": parse_utc_timestamp("2024-01-01"),
            "body": body,
        }

    def csv_text(self, dataset: Dataset) -> str:
        column_names = [name for name in self.raw(dataset) if not self.one_in(40)]
        self.chance.shuffle(column_names)
        records = [[dataset.header(name) for name in column_names]]
        for _ in range(self.chance.randrange(12)):
            row = self.raw(dataset)
            row["collision_id"] = self.pick(
                [row["collision_id"], "12.5", " 1e3 ", "9" * 19, "id"]
            )
            values = [row[name] for name in column_names]
            records.append(
                self.pick([values] * 5 + [values[:-2], [*values, ""], [""], []])
            )
        buffer = io.StringIO()
        quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_terminator = self.pick(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(
            records
        )
        prefix = self.pick(["", "", "\ufeff", "\n", "\ufeff\r\n"])
        return prefix + (
            buffer.getvalue().rstrip("\r\n") if self.one_in(3) else buffer.getvalue()
        )


def _build_load_requests() -> list[dict]:
    requests_by_id = {
        5: ("C again reload", [2016, None, 2016, 1999]),
        1: ("V", [2024, 2030]),
        2: ("P ", [2016]),
        3: (" reload", None),
        4: ("C", None),
        7: (None, []),
        6: ("metabase", [2012]),
        8: ("check", None),
    }
    return [
        {
            "request_id": request_id,
            "requested_at": parse_utc_timestamp("2024-01-01"),
            "data_type": data_type,
            "load_years": years,
        }
        for request_id, (data_type, years) in requests_by_id.items()
    ]
