"""Generate a small dataset in the supplier's schema, covering the edge cases the library must handle.

All rows, including malformed lines, are synthetic. A third of the households have identical attributes,
a third of the updates target one household, and each large table is split across several files.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType

from segmentkit import layout

HOUSEHOLD_COUNT = 330
FIRST_DAY = datetime(2024, 3, 8, tzinfo=timezone.utc)

_COLUMN_VALUES = {
    layout.METRO: [
        "M001",
        "M001",
        "M002",
        "m001",
        "M001 ",
        "",
        "Ｍ",
        "\U0001d40c",
        None,
    ],
    layout.AGE: [20, 22, 24, 9, 100, None],
    layout.DENSITY: ["1", "2", "9", "10", None],
    layout.INCOME: [0, 12_000, 54_900, 88_000, 2**31 - 1, -5, None],
    layout.HAS_PET: ["Y", "N", "U", "y", "", None],
    layout.OCCUPATION: ["K01", "K01", "K02", "K02 ", "k01", "Ķ03", "1D", "2F", None],
    layout.DWELLING: ["S", "M", "T", None],
    layout.HEATING: ["HA", "NaN", "Infinity", "0x10", "1_000", None],
    layout.BUYER_CLASS: ["A", "A", "B", "C", "", None],
    layout.YEARLY_SPEND: [
        *["310", " 75 ", "84.50", "90e0", "-60", "+7", ".5", "5.", "1E2", "120", "45"],
        *["unknown", "$40", "1,250", "", "1e999", "\t3", "4\n", "٣", None],
    ],
    layout.PHOTOGRAPHY_BUYER: [0, 1, None],
    layout.VIDEO_GAME_FLAG: ["Y", "U", None],
    layout.ROOM_COUNT: ["3", "7", "A", None],
    layout.NOTE: [
        '"quoted", with \\ and 森',
        " padded ",
        '""' * 6000,
        "ends in \\",
        None,
        None,
        None,
    ],
    layout.LATITUDE: [0.0, -0.0, 25.5, 31.25, 48.453, math.nan, math.inf, None],
    layout.LONGITUDE: [0.0, -123.773, -80.1, -95.3, -math.inf, None],
    layout.LOCATION: [{"lat": 1.5, "lon": None}, {"lat": None, "lon": None}, None],
    "f9001": [0],
    "f9002": [None],
    "f9003": [1, None],
    "f7205": [0.1, math.nan, None],
    "f4805": [None],
    "f4806": ["U"],
    "f16350": [0, 50, None],
}


def _random_attributes(rng: random.Random) -> dict:
    cluster = rng.randrange(6)
    scores_missing = rng.random() < 0.07
    flags_missing = rng.random() < 0.2
    row = {}
    for idx, field in enumerate(layout.HOUSEHOLD_SCHEMA.fields[2:]):
        if field.name in _COLUMN_VALUES:
            value = rng.choice(_COLUMN_VALUES[field.name])
        elif field.name in layout.LIFESTYLE_SCORES:
            cluster_mean = random.Random(cluster * 1000 + idx).randrange(15, 85)
            value = (
                rng.choice([0, None])
                if scores_missing
                else cluster_mean + rng.randrange(-9, 10)
            )
        elif field.name in layout.LIFESTYLE_FLAGS:
            value = None if flags_missing else rng.choice([*"UUUUUUYYYyN", " Y", ""])
        elif field.dataType == IntegerType():
            value = rng.choice([*range(11), None])
        else:
            assert field.dataType == DoubleType()
            value = rng.choice(
                [rng.random(), rng.gauss(0, 9), math.nan, math.inf, -0.0, 0.0, None]
            )
        row[field.name] = value
    return row


def make_update(
    update_id: int, hh_id: int, as_of: datetime | None, **overrides
) -> dict:
    """Build a synthetic update with random attributes, then apply `overrides`."""
    metadata = {
        "update_id": update_id,
        "as_of": as_of,
        "received_at": as_of or FIRST_DAY,
        "hh_id": hh_id,
    }
    return metadata | _random_attributes(random.Random(update_id)) | overrides


def _make_households(rng: random.Random) -> list[dict]:
    shared_attrs = _random_attributes(rng)
    hh_ids = rng.sample(range(-50, 2000), HOUSEHOLD_COUNT - 1) + [2**63 - 1]
    file_numbers = [10, 10, 10, 100, 101, 110, 130, 0, 9, -3, 70_000]
    return [
        {"hh_id": hh_id, "file_no": rng.choice(file_numbers)}
        | (_random_attributes(rng) if idx % 3 else shared_attrs)
        for idx, hh_id in enumerate(hh_ids)
    ]


def _make_updates(rng: random.Random, households: list[dict]) -> list[dict]:
    hh_ids = [row["hh_id"] for row in households[:25]] + list(range(5000, 5008))
    updates = []
    for update_id in rng.sample(range(-20, 500), 90):
        as_of = rng.choice(
            [None, *[FIRST_DAY + timedelta(hours=11 * step) for step in range(7)]]
        )
        delay = rng.choice(
            [timedelta(hours=hours) for hours in (1, 23.5, 24, 24.000001, 60)]
        )
        hh_id = hh_ids[0] if update_id % 3 == 0 else rng.choice(hh_ids)
        updates.append(
            make_update(
                update_id, hh_id, as_of, received_at=(as_of or FIRST_DAY) + delay
            )
        )
    duplicate_attrs = {
        name: value
        for name, value in households[1].items()
        if name not in ("hh_id", "file_no")
    }
    updates.append(make_update(1000, 6000, FIRST_DAY, **duplicate_attrs))
    updates += rng.choices(updates, k=15)
    rng.shuffle(updates)
    return updates


def _csv_line(values: list) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        value.replace("\n", "") if isinstance(value, str) else value for value in values
    )
    return buffer.getvalue()


def _make_extract_lines(rng: random.Random) -> list[dict]:
    columns = layout.EXTRACT_SCHEMA.fieldNames()

    def make_line(hh_id, **overrides) -> str:
        row = {"hh_id": hh_id} | _random_attributes(rng) | overrides
        return _csv_line([row[name] for name in columns])

    valid_line = make_line(7, f9005="NOTE", f3926="1")
    lines = [
        *[make_line(hh_id) for hh_id in range(100, 220)],
        *[
            ",".join(columns),
            '"hh_id",x',
            "hh_id",
            " hh_id,x",
            "",
            "   ",
            "\t",
            None,
            valid_line,
            valid_line,
        ],
        *[valid_line + ",", valid_line.rpartition(",")[0], "," * 361],
        *[
            make_line(hh_id)
            for hh_id in ("?", "", " +8 ", "-9", "1.0", "\t5", 2**63, 2**63 - 1)
        ],
        *[
            valid_line.replace("NOTE", note)
            for note in ('"open', 'in"side', '"a"b', '""', '"a,""b"","')
        ],
        '"7"' + valid_line[1:],
        make_line(
            1,
            f3753=" 42 ",
            f3464=2**31,
            f3931="1.0",
            f3927="x",
            f7201=" 1e2 ",
            f7202="1D",
        ),
        make_line(
            2, f16383=" 0 ", f15101="7.5", f15102="", f16341="+33", f1009="maybe"
        ),
    ]
    rng.shuffle(lines)
    return [
        {"line_id": idx, "file_name": f"extract-{idx % 2}.csv", "line": line}
        for idx, line in enumerate(lines)
    ]


def _make_catalogue(rng: random.Random) -> list[dict]:
    lifestyle_columns = [*layout.LIFESTYLE_SCORES, *layout.LIFESTYLE_FLAGS]
    entries = [
        *[
            (name, rng.choice(["Lifestyle", "LIFESTYLE"]), "Any")
            for name in lifestyle_columns + lifestyle_columns[:5]
        ],
        *[(name, "Media", None) for name in layout.MEDIA_SCORES],
        *[
            ("f30001", "lifestyle", "x"),
            ("F14815", "lifestyle", "x"),
            ("f30002", "MEDIA", "x"),
        ],
        *[
            (name, "Crédit/../É", 'Bands "1-9"')
            for name in ("f7101", "f7201", "f9005", "hh_id", "loc")
        ],
        *[
            ("f3753", " media", "a,b"),
            ("f3753", "", ""),
            ("file_no", "two\nlines", "back\\"),
        ],
        *[
            ("f3464", None, "cr\r\nlf"),
            (None, "media", " padded "),
            (None, None, None),
            ("", "#", "#"),
        ],
    ]
    rng.shuffle(entries)
    return [
        dict(zip(["column_name", "vertical", "vertical_2"], entry)) for entry in entries
    ]


def _make_dictionary() -> list[dict]:
    entries = [
        *[
            (name, f"About {name}", 0.0, 70.0, None)
            for name in layout.LIFESTYLE_SCORES[::2]
        ],
        *[(name, None, None, None, ["Y", "U"]) for name in layout.LIFESTYLE_FLAGS[:8]],
        ("f9268", None, None, None, ["Y", None, ""]),
        ("f10952", None, None, None, []),
        ("f7504", None, 2.0, math.nan, ["1", "2", "10"]),
        ("f3926", None, None, 100.0, None),
        ("f7201", None, -math.inf, math.inf, None),
        ("f7202", None, math.nan, math.nan, None),
        ("f3753", None, None, None, ["20"]),
        ("f9002", None, 0.0, 1.0, None),
        ("hh_id", None, 0.0, None, None),
        ("loc", None, 0.0, 1.0, None),
        ("f30001", "Withdrawn", 0.0, 1.0, None),
    ]
    columns = ["column_name", "description", "min_value", "max_value", "codes"]
    return [dict(zip(columns, entry)) for entry in entries]


def _make_centres(rng: random.Random) -> list[dict]:
    centres = [
        {
            name: rng.choice([35, 45, 55, 65, 0, None])
            for name in layout.LIFESTYLE_SCORES
        }
        for _ in range(4)
    ]
    outlier_centre = dict.fromkeys(layout.LIFESTYLE_SCORES, 9000)
    rows = zip([7, 3, 2**40, -1, 5, 11], [*centres, centres[0], outlier_centre])
    return [{"centre_id": centre_id} | centre for centre_id, centre in rows]


def write_parts(
    table_dir: Path, rows: list[dict], schema: pa.Schema | None = None, parts: int = 1
) -> None:
    """Append rows to a table directory, distributing them round-robin across `parts` new Parquet files."""
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(rows, schema)
    for part in range(parts):
        path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
        pq.write_table(
            table.take(pa.array(range(part, len(rows), parts), pa.int64())), path
        )


def write_edge_case_tables(data_dir: Path) -> None:
    """Write all six test tables to `data_dir`."""
    rng = random.Random(5)
    households = _make_households(rng)
    updates = _make_updates(rng, households)
    score_fields = [(name, pa.int32()) for name in layout.LIFESTYLE_SCORES]
    centre_schema = pa.schema([("centre_id", pa.int64()), *score_fields])
    write_parts(
        data_dir / "households.parquet",
        households,
        to_arrow_schema(layout.HOUSEHOLD_SCHEMA),
        3,
    )
    write_parts(
        data_dir / "household_updates.parquet",
        updates,
        to_arrow_schema(layout.UPDATE_SCHEMA),
        3,
    )
    write_parts(data_dir / "extract_lines.parquet", _make_extract_lines(rng), parts=2)
    write_parts(data_dir / "verticals.parquet", _make_catalogue(rng))
    write_parts(data_dir / "data_dictionary.parquet", _make_dictionary())
    write_parts(data_dir / "start_centres.parquet", _make_centres(rng), centre_schema)
