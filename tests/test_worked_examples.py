"""Query tests on four synthetic households, with hand-computed expected values."""

import math
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from segmentkit import layout
from segmentkit.cli import find_queries
from tests.awkward_tables import FIRST_DAY, write_parts

# Omitted columns are null. Only the first lifestyle score varies, so it alone determines distances:
# household 1 matches centre 7, household 2 is equidistant from 7 and 3, and the rest (imputed as 50) match centre 3.
HOUSEHOLDS = {
    "hh_id": [1, 2, 3, 4],
    "file_no": [10, 10, 101, 9],
    "metro": ["A", "A", None, "B"],
    "f3753": [20, 20, None, 30],
    "f7035": [10, 30, 50, None],
    "f7504": ["9", "10", "9", None],
    "f9268": ["U", "y", None, ""],
    "f5558": [1, 2, 3, None],
    "f3926": [" 10 ", "3e1", "16", "1D"],
    "f14815": [10, 30, 0, None],
    "f15101": [0, 11, None, None],
    "f4801": ["Y", "U", "Y", "y"],
    "f7201": [0.0, -0.0, math.nan, None],
    "latitude": [0.0, 40.5, math.nan, -3.0],
    "longitude": [-70.0, None, 5.0, math.inf],
}
UPDATES = {
    "update_id": [5, 6, 9, 7, 7],
    "hh_id": [1, 1, 1, 8, 8],
    "as_of": [FIRST_DAY, FIRST_DAY, None, *[FIRST_DAY + timedelta(days=1)] * 2],
    "f14815": [10, 60, 10, 12, 12],
    "f4873": ["U", "Y", "U", "y", "y"],
    "f1009": [1, 0, 1, None, None],
}
CATALOGUE = {
    "column_name": [
        "f7201",
        "f7201",
        "f9268",
        "f9268",
        "F9268",
        "file_no",
        "metro",
        None,
    ],
    "vertical": ["Money", "MONEY", "money", "pets", "pets", "source", None, "pets"],
    "vertical_2": ["any"] * 8,
}
DICTIONARY = {
    "column_name": ["f9268", "f3926", "f7201", "f9002", "withdrawn"],
    "description": ["any"] * 5,
    "min_value": [None, 10.0, None, 0.0, 0.0],
    "max_value": [None, 16.0, 1.0, 1.0, 1.0],
    "codes": [["U", "Y"], None, None, None, None],
}
CENTRES = {"centre_id": [7, 3, 5], "f14815": [10, 0, 99]}

SQRT_2 = math.sqrt(2)
ONE_FLAG = "0" + "1" * 134

# Maps each query name to (filter condition, expected rows).
EXAMPLES = {
    "align_interest_columns": (
        "hh_id IN (1, 3, 8)",
        [
            (1, True, True, None, 10, 1.0, 0.5, 0, None),
            (3, True, False, None, 50, None, None, None, None),
            (8, False, True, None, None, 0.5, 0.5, None, None),
        ],
    ),
    "catalogue_audit": (
        "column_name IN ('f7201', 'f9268', 'F9268', 'metro', 'hh_id')",
        [
            ("f7201", 2, 1, "ok"),
            ("f9268", 2, 2, "conflict"),
            ("F9268", 1, 1, "absent"),
            ("metro", 1, 0, "unlisted"),
            ("hh_id", 0, 0, "unlisted"),
        ],
    ),
    "centre_inertia": (
        "true",
        [(3, 3, 400.0, 400.0), (5, 0, 0.0, 400.0), (7, 1, 0.0, 400.0)],
    ),
    "coordinate_bounds": (
        "true",
        [
            ("all", None, 4, -3.0, 40.5, -70.0, 5.0),
            ("metro", "A", 2, 0.0, 40.5, -70.0, -70.0),
            ("metro", "B", 1, -3.0, -3.0, None, None),
            ("metro", None, 1, None, None, 5.0, 5.0),
        ],
    ),
    "describe_columns": (
        "column_name IN ('f7035', 'f7504', 'f7201', 'f9002')",
        [
            ("f7035", 3, 30.0, 20.0, 10.0, 50.0, None, None),
            ("f7504", 3, 28 / 3, math.sqrt(1 / 3), None, None, "10", "9"),
            ("f7201", 3, 0.0, 0.0, 0.0, 0.0, None, None),
            ("f9002", 0, None, None, None, None, None, None),
        ],
    ),
    "dictionary_violations": (
        "true",
        [
            ("f9268", 3, 2, 2 / 3),
            ("f3926", 4, 2, 0.5),
            ("f7201", 3, 1, 1 / 3),
            ("f9002", 0, 0, None),
        ],
    ),
    "distinct_counts": (
        "column_name IN ('file_no', 'f7201', 'f9268', 'f9002')",
        [
            ("file_no", 3, False),
            ("f7201", 3, True),
            ("f9268", 4, True),
            ("f9002", 1, True),
        ],
    ),
    "distinct_values": (
        "column_name IN ('f3753', 'f9268', 'f7201', 'file_no')",
        [("f3753", "20", 2), ("f3753", "30", 1), ("f3753", None, 1)]
        + [("f9268", value, 1) for value in ("U", "y", "", None)],
    ),
    "file_running_counts": ("true", [(9, 1, 1), (10, 2, 3), (101, 1, 4)]),
    "file_sample_bias": (
        "column_name IN ('f7035', 'f7201', 'f9002')",
        [
            ("f7035", 2, 20.0, 3, 30.0, 20.0, -0.5),
            ("f7201", 2, 0.0, 2, 0.0, 0.0, None),
            ("f9002", 0, None, 0, None, None, None),
        ],
    ),
    "first_households": (
        "true",
        [
            (1, 4, 9, [None] * 60),
            (2, 1, 10, [10] + [None] * 59),
            (3, 2, 10, [30] + [None] * 59),
            (4, 3, 101, [0] + [None] * 59),
        ],
    ),
    "measures_by_age": (
        "measure = 'f7035'",
        [
            ("f7035", 20, 2, 2, 20.0, 10 * SQRT_2, 10, 30),
            ("f7035", 30, 1, 0, None, None, None, None),
            ("f7035", None, 0, 1, 50.0, None, 50, 50),
        ],
    ),
    "missing_cells_by_topic": (
        "true",
        [("money", 2, 3, True, 2), ("pets", 1, 1, True, 3), ("source", 1, 0, False, 4)],
    ),
    "missingness_patterns": (
        "true",
        [
            (False, True, ONE_FLAG, 1, 0.25),
            (False, False, ONE_FLAG, 1, 0.25),
            (True, True, ONE_FLAG, 2, 0.5),
        ],
    ),
    "recode_unknown_scores": (
        "hh_id < 4",
        [
            (1, [10] + [None] * 59, [5] + [None] * 14),
            (2, [30] + [None] * 59, [11] + [None] * 14),
            (3, [50] + [None] * 59, [None] * 15),
        ],
    ),
    "segment_interest_profiles": (
        "flag_column IN ('f4801', 'f4802')",
        [
            (3, "f4801", 1, 2, 0.5, 0.75),
            (7, "f4801", 1, 1, 1.0, 1.5),
            (3, "f4802", 0, 0, None, None),
            (7, "f4802", 0, 0, None, None),
        ],
    ),
    "segment_migration": ("true", [(7, 3, 1, 1), (3, 3, 3, 0), (None, 7, 1, 1)]),
    "segment_purchasing_power": (
        "measure = 'f7035'",
        [
            ("f7035", 7, 20, 1, 10.0, 10.0),
            ("f7035", 3, 20, 1, 30.0, 30.0),
            ("f7035", 3, 30, 1, None, None),
            ("f7035", 3, None, 0, 50.0, 0.0),
        ],
    ),
    "unknown_code_counts": (
        "column_name IN ('f14815', 'f4801', 'all')",
        [
            ("f14815", "0", 1, 0.25),
            ("f4801", "Y", 2, 0.5),
            ("f4801", "U", 1, 0.25),
            ("all", "0", 2, 2 / (4 * 75)),
            ("all", "Y", 2, 2 / (4 * 135)),
            ("all", "U", 1, 1 / (4 * 135)),
        ],
    ),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("examples")
    score_fields = [(name, pa.int32()) for name in layout.LIFESTYLE_SCORES]
    tables = {
        "households": (HOUSEHOLDS, to_arrow_schema(layout.HOUSEHOLD_SCHEMA)),
        "household_updates": (UPDATES, to_arrow_schema(layout.UPDATE_SCHEMA)),
        "verticals": (CATALOGUE, None),
        "data_dictionary": (DICTIONARY, None),
        "start_centres": (
            CENTRES,
            pa.schema([("centre_id", pa.int64()), *score_fields]),
        ),
    }
    for name, (columns, schema) in tables.items():
        write_parts(data_dir / f"{name}.parquet", pa.table(columns).to_pylist(), schema)
    return str(data_dir)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, example_dir, name):
    condition, expected = EXAMPLES[name]
    actual = map(
        tuple, find_queries()[name](spark, example_dir).where(condition).collect()
    )
    assert sorted(actual, key=str) == [
        tuple(map(pytest.approx, row)) for row in sorted(expected, key=str)
    ]
