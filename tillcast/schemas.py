"""Typed table schemas of the retail pipeline and their wire (message) names.

Each table is declared once as a list of ``(column, spark type, wire name)``;
the typed ``StructType``, the all-text wire schema and the column constraints
are derived from it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    wire: str | None = None  # member name on the wire; None: not sent
    max_len: int | None = None  # string length limit in code points
    not_null: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = field(default=())

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def wire_columns(self) -> tuple[Column, ...]:
        return tuple(c for c in self.columns if c.wire is not None)

    @property
    def wire_struct(self) -> T.StructType:
        """The message payload: every sent member as nullable text."""
        return T.StructType([T.StructField(c.wire, T.StringType(), True) for c in self.wire_columns])

    def names(self) -> list[str]:
        return [c.name for c in self.columns]


INT = T.IntegerType()
LONG = T.LongType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampNTZType()
DOUBLE = T.DoubleType()
PRECIP = T.DecimalType(38, 18)

RECORD = TableSpec(
    "record",
    (
        Column("id", LONG, not_null=True),
        Column("store", STR, "store", max_len=10, not_null=True),
        Column("dayofweek", INT, "dayOfWeek"),
        Column("date", DATE, "date"),
        Column("sales", INT, "sales"),
        Column("customers", INT, "customers"),
        Column("open", BOOL, "open"),
        Column("promo", BOOL, "promo"),
        Column("schoolholiday", BOOL, "schoolHoliday"),
        Column("stateholiday", STR, "stateHoliday", max_len=1),
        Column("event_timestamp", TS),
    ),
    key=("id",),
)

STORE = TableSpec(
    "store",
    (
        Column("store", STR, "store", max_len=10),
        Column("storetype", STR, "storeType", max_len=1),
        Column("assortment", STR, "assortment", max_len=1),
        Column("competitiondistance", INT, "competitionDistance"),
        Column("competitionopensincemonth", INT, "competitionOpenSinceMonth"),
        Column("competitionopensinceyear", INT, "competitionOpenSinceYear"),
        Column("promo2", BOOL, "promo2"),
        Column("promo2sinceweek", INT, "promo2SinceWeek"),
        Column("promo2sinceyear", INT, "promo2SinceYear"),
        Column("promointerval", STR, "promoInterval", max_len=50),
        Column("storestate", STR, "storeState", max_len=5),
    ),
)

# Weather measures: typed column name and the header / member name of the
# raw state files, in file order.
WEATHER_MEASURES: tuple[tuple[str, str], ...] = (
    ("maxtemperaturec", "maxTemperatureC"),
    ("meantemperaturec", "meanTemperatureC"),
    ("mintemperaturec", "minTemperatureC"),
    ("dewpointc", "dewPointC"),
    ("meandewpointc", "meanDewPointC"),
    ("mindewpointc", "minDewpointC"),
    ("maxhumidity", "maxHumidity"),
    ("meanhumidity", "meanHumidity"),
    ("minhumidity", "minHumidity"),
    ("maxsealevelpressurehpa", "maxSeaLevelPressurehPa"),
    ("meansealevelpressurehpa", "meanSeaLevelPressurehPa"),
    ("minsealevelpressurehpa", "minSeaLevelPressurehPa"),
    ("maxvisibilitykm", "maxVisibilityKm"),
    ("meanvisibilitykm", "meanVisibilityKm"),
    ("minvisibilitykm", "minVisibilityKm"),
    ("maxwindspeedkmh", "maxWindSpeedKmH"),
    ("meanwindspeedkmh", "meanWindSpeedKmH"),
    ("maxgustspeedkmh", "maxGustSpeedKmH"),
    ("precipitationmm", "precipitationMm"),
    ("cloudcover", "cloudCover"),
    ("events", "events"),
    ("winddirdegrees", "windDirDegrees"),
)

_WEATHER_TYPES = {"precipitationmm": PRECIP, "events": STR}

WEATHER = TableSpec(
    "weather",
    (Column("date", DATE, "date"),)
    + tuple(
        Column(name, _WEATHER_TYPES.get(name, INT), wire, max_len=50 if name == "events" else None)
        for name, wire in WEATHER_MEASURES
    )
    + (Column("state", STR, "state", max_len=5),),
)

FEATURE_LOG_VALUES: tuple[str, ...] = (
    "prevquarter_sales",
    "shopavg_open",
    "promo",
    "daysincompetition",
    "weather_maxtemp",
)

# Topic name of each table on the message bus.
TOPICS = {"record": "Record", "store": "Store", "weather": "Weather"}
SPECS = {"record": RECORD, "store": STORE, "weather": WEATHER}
# Schema id of each table in framed Avro messages.
SCHEMA_IDS = {"record": 1, "store": 2, "weather": 3}
