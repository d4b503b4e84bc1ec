"""Synthetic raw tables for tests. All ids, places, labels and malformed values are fictional."""

import random
from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from blotter.sources.schemas import WEATHER_TABLES, get_schema, warehouse_inputs

Tables = Mapping[str, Sequence[tuple]]

ASB = "Anti-social behaviour"
DELIVERED = date(2016, 8, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
}


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    """Write rows as a Parquet file with the declared schema of the named table."""
    fields = [field.split() for field in get_schema(name).split(",")]
    columns = {
        column: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
        for i, (column, dtype) in enumerate(fields)
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(folder: Path, tables: Tables) -> str:
    """Write a full set of raw tables, using an empty table for any not provided."""
    for name in {
        *warehouse_inputs(),
        "label_rules",
        "borough_budget",
        "street_lines",
        *tables,
    }:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def rewrite_table(
    folder: str, name: str, transform: Callable[[pa.Table], pa.Table]
) -> None:
    """Transform a raw table in place without enforcing its declared schema."""
    path = f"{folder}/{name}.parquet"
    pq.write_table(transform(pq.read_table(path)), path)


def report(
    crime_id,
    month="2016-06",
    area="N1",
    crime_type="Burglary",
    outcome=None,
    delivered=DELIVERED,
) -> tuple:
    """Build a street feed row."""
    return crime_id, month, area, crime_type, outcome, None, delivered


def outcome(crime_id, month="2016-07", label="Fined", delivered=DELIVERED) -> tuple:
    """Build an outcome feed row."""
    return crime_id, month, label, delivered


def make_sample_tables(**overrides: Sequence[tuple]) -> Tables:
    """Build valid lookups and June and July 2016 weather for two boroughs, merged with the given tables."""
    readings = {
        "temp": ("20", "22"),
        "rainfall": ("50", "40"),
        "sun_hours": ("150", "210"),
    }
    return {
        "boroughs": [(7, "North Vale", 100), (8, "South Vale", 100)],
        "area_lookup": [
            ("N1", "North Vale 001A"),
            ("N2", "North Vale 002A"),
            ("S1", "South Vale 001A"),
        ],
        "borough_pop": [
            ("North Vale", None, None, None, 2500, 3000),
            ("South Vale", None, None, None, None, 1000),
        ],
        "label_rules": [
            ("crime_type", ASB, "Antisocial"),
            ("crime_type", "Assault", "Violent"),
            ("crime_type", "Fraud", "Other"),
            *(
                (kind, "Cautioned", "Warning")
                for kind in ("first_outcome", "final_outcome")
            ),
            *(
                (kind, "Dropped", "No Consequence")
                for kind in ("first_outcome", "final_outcome")
            ),
        ],
        **{
            WEATHER_TABLES[measure]: [
                ("2016-06-01", 100, june),
                ("2016-07-01", 100, july),
            ]
            for measure, (june, july) in readings.items()
        },
        **overrides,
    }


_BOROUGHS = [
    (1, "Alder Vale", 101),
    (2, "Bryn  ", 101),
    (3, "Çatal Mere", 102),
    (4, "ALDER VALE", 103),
    (5, None, 104),
    (6, "Long Marston under the Old Hill", 105),
    (-7, "Minus", -8),
    (2**62, "Vast", 2**62),
    (9, "", 109),
    (10, "No Weather", 999),
]
_AREAS = [
    ("A1", "Alder Vale 001A"),
    ("A2", "alder vale  002B"),
    ("a1", "Alder Vale 003C 003C"),
    ("B1", "Bryn 001A"),
    ("B1 ", " Bryn 002A"),
    ("C1", "ÇATAL MERE 001A"),
    ("C2", "Catal Mere 001A"),
    ("L1", "Long Marston under the 001A"),
    ("L2", "Long Marston under the Old Hill 001A"),
    ("M1", "Minus 001A"),
    ("V1", "Vast 🙂01A"),
    ("", " 001A 001A"),
    ("W1", "No Weather 001A"),
    ("X1", " 001A"),
    ("X2", None),
    ("X3", "Elsewhere 001A"),
]
_POPULATIONS = [
    ("  Alder Vale ", 1000, 1100, None, 1300, 1400),
    ("ALDER VALE", 1000, 1150, None, 0, 1400),
    ("bryn", 500, 510, 520, 530, 540),
    ("bryn", 500, 510, 520, 530, 540),
    ("çatal mere", -5, 800, 810, 820, 2**31 - 1),
    ("Long Marston under the", 70, 70, 70, 70, 70),
    ("Minus", 90, 91, 92, 93, 94),
    ("Vast", 1, 2, 3, 4, 5),
    (" ", 40, 40, 40, 40, 40),
    ("No Weather", 60, 60, 60, 60, 60),
    ("All boroughs", 9, 9, 9, 9, 9),
    (None, None, 3, None, None, None),
]
_BUDGETS = [
    *[(" Alder Vale ", 2015, 4_000_000)] * 2,
    ("ALDER VALE", 2015, 0),
    ("Alder Vale", 2016, 5_000_000),
    ("Alder Vale", 2016, 5_500_000),
    *(
        (name, year, 2_000_000)
        for name in ("bryn", "çatal mere", "Minus")
        for year in (2013, 2015, 2016)
    ),
    ("Vast", 2016, 2**63 - 1),
    ("Vast", 2015, -1),
    ("Vast", 2014, None),
    ("Vast", None, 1),
    ("All boroughs", 2016, 9),
    (None, 2016, 9),
]
_CRIME_TYPES = [
    ASB,
    ASB,
    "ANTI-SOCIAL BEHAVIOUR  ",
    f" {ASB}",
    "Burglary",
    "burglary ",
    "Burglary\t",
    "Assault",
    "ASSAULT",
]
_CRIME_TYPES += ["Fraud", "Fraud", "Émeute", "émeute", "None", "", "ｚ", "🙂", None]
_OUTCOMES = [
    "Fined",
    "FINED ",
    "Cautioned",
    "cautioned",
    "Dropped",
    "Dropped ",
    "Écroué",
    "None",
    "NONE ",
    "",
    " ",
    None,
    None,
]
_RULES = [
    ("crime_type", "anti-social behaviour ", "Antisocial"),
    ("crime_type", "Assault", "Other"),
    ("crime_type", "ASSAULT", "Violent"),
    ("crime_type", "ÉMEUTE", "Violent"),
    ("crime_type", "Fraud", "Other"),
    ("crime_type", "Fraud", "violent"),
    ("crime_type", "Burglary", "Warning"),
    ("Crime_Type", "Burglary", "Other"),
    ("first_outcome", "Cautioned", "Warning"),
    ("first_outcome", "Dropped", "Warning"),
    ("first_outcome", "dropped", "No Consequence"),
    ("first_outcome", "None", "Warning"),
    ("final_outcome", "Cautioned", "Warning"),
    ("final_outcome", "Dropped", "No Consequence"),
    ("final_outcome", "Fined", "Violent"),
    ("final_outcome", "", "Warning"),
    ("final_outcome", "écroué", "Warning"),
    ("final_outcome", "Écroué", "Penalty Issued"),
]
_EDGE_CASE_MONTHS = [
    "2016/06",
    "201607",
    "2012",
    "2016-13",
    "2016-00",
    "2016-6",
    "06-2016",
    "+016-06",
    "２０１６-06",
]
_EDGE_CASE_MONTHS += [
    "2016-06\n",
    "2011-12",
    "2018-12",
    "2019-01",
    "0000-01",
    "9999-12",
    "",
    "unknown",
    None,
]
_EDGE_CASE_READINGS = [
    None,
    "",
    "n/a",
    "NaN",
    "Infinity",
    "12,5",
    "1e999",
    "1d",
    "0x10",
    "\t5",
    "-0",
    "0",
    " +.5e1 ",
    "7.",
]
_CSV_LINES = [
    "a,2016-06,A1,Burglary,,",
    'b,2016-06,A1,"Theft, other","","said ""no"", twice"\r',
    '"c","","",""," padded ",back\\slash\\',
    ",,,,,",
    "d,e,f,g,h,i\r\r",
    'j,k,l,m,n,"line\nbreak 🙂"',
    'o,p,q,r,s,"' + 'long ""note"", ' * 20_000 + '"',
    "",
    "\r",
    "too,few",
    "one,field,too,many,in,this,line",
    'stray,quo"te,c,d,e,f',
    'a,b,c,d,e,"unclosed',
    'a,b,c,d,"closed"early,f',
    'a,b,c,d, "spaced",f',
    'a,b,c,d,e,"""',
]


def make_dirty_tables(seed: int = 1, rows: int = 1500) -> Tables:
    """Generate small tables with nulls, duplicates, conflicts, edge-case text and a hot key on a third of the rows."""
    rng = random.Random(seed)
    months = [
        f"{year}-{month:02d}" for year in range(2012, 2017) for month in range(1, 13)
    ]
    areas = [code for code, _ in _AREAS] + ["A1", "A1", "B1", "C1", "nowhere", None]

    def random_month() -> str | None:
        return rng.choice(
            rng.choice([months, months, months, months[-8:-4], _EDGE_CASE_MONTHS])
        )

    def random_id() -> str | None:
        regular_id = f"id{rng.randrange(rows)}"
        return rng.choices(
            [regular_id, "hot", None, rng.choice(["", "ID1", "id1 "])], [45, 33, 20, 2]
        )[0]

    def random_delivery_date() -> date:
        return date(2012, 2, 1) + timedelta(days=50 * rng.randrange(40))

    def add_duplicates(table: list[tuple]) -> list[tuple]:
        duplicates = [
            (*row[:-1], rng.choice([row[-1], random_delivery_date()]))
            for row in rng.choices(table, k=len(table) // 5)
        ]
        return rng.sample(table + duplicates, len(table) + len(duplicates))

    def make_street_rows(count: int) -> list[tuple]:
        random_reports = [
            report(
                random_id(),
                random_month(),
                rng.choice(areas),
                rng.choice(_CRIME_TYPES),
                rng.choice(_OUTCOMES),
                random_delivery_date(),
            )
            for _ in range(count)
        ]
        return add_duplicates(
            random_reports
            + [
                report(None, "2016-06", "A1", ASB, None, random_delivery_date())
                for _ in range(count // 20)
            ]
        )

    def make_outcome_rows(count: int) -> list[tuple]:
        return add_duplicates(
            [
                outcome(
                    random_id(),
                    random_month(),
                    rng.choice(_OUTCOMES),
                    random_delivery_date(),
                )
                for _ in range(count)
            ]
        )

    def make_weather_rows(low: int, high: int) -> list[tuple]:
        table = [
            (None, 101, "1"),
            ("2016-06", None, "1"),
            ("201606", 101, "1"),
            ("2016-13", 101, "1"),
        ]
        for grid_id in (101, 102, 103, 105, -8, 2**62, 109, 555):
            for period in ("2011-12", *months, "2019-01"):
                value = round(rng.uniform(low, high), 1)
                choices = [
                    [f"{value}"],
                    [f"{value}", f" {value}0"],
                    [f"{value}", "3"],
                    [rng.choice(_EDGE_CASE_READINGS)],
                    [],
                ]
                readings = rng.choices(choices, [80, 8, 3, 6, 3])[0]
                table += [
                    (period + rng.choice(["", "-01", "-01 00:00"]), grid_id, reading)
                    for reading in readings
                ]
        return table

    return {
        "city_street": make_street_rows(rows // 3),
        "metro_street": make_street_rows(rows),
        "city_outcome": make_outcome_rows(rows),
        "metro_outcome": make_outcome_rows(3 * rows),
        "boroughs": _BOROUGHS,
        "area_lookup": _AREAS,
        "borough_pop": _POPULATIONS,
        "label_rules": _RULES,
        "borough_budget": _BUDGETS,
        "weather_temp": make_weather_rows(-5, 25),
        "weather_rain": make_weather_rows(0, 150),
        "weather_sun": make_weather_rows(10, 250),
        "street_lines": [
            (file_name, line_no, text)
            for file_name in ("one.csv", "two.csv")
            for line_no, text in enumerate(
                ["\ufeffid,month,area,type,outcome,note", *_CSV_LINES], start=1
            )
        ],
    }
