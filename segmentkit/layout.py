"""Schemas for the supplier's household records: coded column names, their types and their meanings.

Only `segmentkit.plans` uses this module. Operators take column names as arguments.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _column_range(first: int, last: int) -> tuple[str, ...]:
    return tuple(f"f{number}" for number in range(first, last + 1))


KEY = "hh_id"
FILE_NO = "file_no"
METRO = "metro"
LATITUDE = "latitude"
LONGITUDE = "longitude"
LOCATION = "loc"

AGE = "f3753"
DENSITY = "f7504"
HOME_VALUE = "f3464"
INCOME = "f14592"
MID_APPAREL_SPEND = "f3931"
HIGH_APPAREL_SPEND = "f3927"
GADGET_SPEND = "f7035"
HAS_PET = "f9268"
HOUSEHOLD_SIZE = "f5558"
OCCUPATION = "f10710"
DWELLING = "f10952"
YEARS_AT_ADDRESS = "f3473"
HEATING = "f3471"
BUYER_CLASS = "f14593"
YEARLY_SPEND = "f3926"
ROOM_COUNT = "f9004"
NOTE = "f9005"

PHOTOGRAPHY_SCORE = "f16383"
PHOTOGRAPHY_FLAGS = ("f4873", "f8867")
PHOTOGRAPHY_BUYER = "f1009"
VIDEO_GAME_SCORE = "f14815"
VIDEO_GAME_FLAG = "f9013"

SPEND_MEASURES = (GADGET_SPEND, MID_APPAREL_SPEND, HIGH_APPAREL_SPEND)
MONEY_MEASURES = (HOME_VALUE, INCOME, *SPEND_MEASURES)

# Modelled propensity scores from 1 (most likely) to 99; 0 means unknown.
LIFESTYLE_SCORES = (VIDEO_GAME_SCORE, *_column_range(16341, 16399))
LIFESTYLE_MIDPOINT = 50
# Modelled scores from 1 to 10; 0 means unknown.
MEDIA_SCORES = _column_range(15101, 15115)
MEDIA_MIDPOINT = 5
# Self-reported interests: Y, U (unknown) or null.
LIFESTYLE_FLAGS = (*_column_range(4801, 4934), "f8867")

UNUSED_COLUMNS = _column_range(9001, 9003)
NEIGHBOURHOOD_SHARES = _column_range(2101, 2140)
ORDER_COUNTS = _column_range(6101, 6160)
FINANCE_BANDS = _column_range(7101, 7120)
FINANCE_RATIOS = _column_range(7201, 7206)

MODEL_FEATURES = (HAS_PET, DENSITY, OCCUPATION, DWELLING)
MODEL_COLUMNS = (
    BUYER_CLASS,
    HOME_VALUE,
    YEARS_AT_ADDRESS,
    HAS_PET,
    HOUSEHOLD_SIZE,
    DENSITY,
    OCCUPATION,
    DWELLING,
    YEARLY_SPEND,
)

UPDATE_ID = "update_id"
AS_OF = "as_of"
RECEIVED_AT = "received_at"
# Ordering columns for a household's records; the record with the greatest values is the latest.
RECENCY = (AS_OF, UPDATE_ID)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


_ATTRIBUTE_FIELDS = [
    *_fields(StringType(), METRO),
    *_fields(IntegerType(), AGE),
    *_fields(StringType(), DENSITY),
    *_fields(IntegerType(), HOME_VALUE, INCOME),
    *_fields(IntegerType(), MID_APPAREL_SPEND, HIGH_APPAREL_SPEND, GADGET_SPEND),
    *_fields(StringType(), HAS_PET),
    *_fields(IntegerType(), HOUSEHOLD_SIZE),
    *_fields(StringType(), OCCUPATION, DWELLING),
    *_fields(IntegerType(), YEARS_AT_ADDRESS),
    *_fields(StringType(), HEATING, BUYER_CLASS, YEARLY_SPEND),
    *_fields(IntegerType(), PHOTOGRAPHY_BUYER),
    *_fields(StringType(), VIDEO_GAME_FLAG),
    *_fields(IntegerType(), *UNUSED_COLUMNS),
    *_fields(StringType(), ROOM_COUNT, NOTE),
    *_fields(IntegerType(), *LIFESTYLE_SCORES),
    *_fields(StringType(), *LIFESTYLE_FLAGS),
    *_fields(
        IntegerType(),
        *MEDIA_SCORES,
        *NEIGHBOURHOOD_SHARES,
        *ORDER_COUNTS,
        *FINANCE_BANDS,
    ),
    *_fields(DoubleType(), *FINANCE_RATIOS, LATITUDE, LONGITUDE),
]
_KEY_FIELD = StructField(KEY, LongType())
_LOCATION_FIELD = StructField(LOCATION, StructType(_fields(DoubleType(), "lat", "lon")))

HOUSEHOLD_SCHEMA = StructType(
    [
        _KEY_FIELD,
        StructField(FILE_NO, IntegerType()),
        *_ATTRIBUTE_FIELDS,
        _LOCATION_FIELD,
    ]
)
UPDATE_SCHEMA = StructType(
    [
        StructField(UPDATE_ID, LongType()),
        *_fields(TimestampType(), AS_OF, RECEIVED_AT),
        _KEY_FIELD,
        *_ATTRIBUTE_FIELDS,
        _LOCATION_FIELD,
    ]
)
EXTRACT_SCHEMA = StructType([_KEY_FIELD, *_ATTRIBUTE_FIELDS])

_NON_ATTRIBUTE_COLUMNS = {KEY, FILE_NO, LOCATION, UPDATE_ID, AS_OF, RECEIVED_AT}


def get_attribute_columns(columns: list[str]) -> list[str]:
    """Return the household attribute columns, excluding keys, ingestion metadata and `loc`."""
    return [name for name in columns if name not in _NON_ATTRIBUTE_COLUMNS]
