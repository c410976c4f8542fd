"""Schemas of the three datasets, mapping raw download columns to stored table columns."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import col

from roadledger.functions import parsing


@dataclass(frozen=True)
class ValueType:
    """A SQL type and the function that parses it from raw text."""

    sql: str
    parse: Callable[[Column], Column]


ID = ValueType("bigint", parsing.parse_id)
INTEGER = ValueType("int", parsing.parse_whole)
DECIMAL = ValueType("double", parsing.parse_decimal)
DATE = ValueType("date", parsing.parse_date)
TIME = ValueType("string", parsing.parse_time)
TEXT = ValueType("string", parsing.parse_text)


@dataclass(frozen=True)
class Field:
    """A stored column and its source column in the download."""

    name: str
    type: ValueType
    downloaded_as: str | None = None
    required: bool = True

    @property
    def raw_name(self) -> str:
        """The column's name in a download."""
        return self.downloaded_as or self.name

    @cached_property
    def parsed(self) -> Column:
        """The expression that parses the raw column into its stored type."""
        return self.type.parse(col(self.raw_name).cast("string"))


@dataclass(frozen=True)
class Dataset:
    """A dataset definition, identified by a one-letter ``kind`` in requests and reports."""

    kind: str
    name: str
    record_id: str
    fields: tuple[Field, ...]
    header_separator: str = "_"

    @property
    def columns(self) -> list[str]:
        """The stored column names, in table order."""
        return [field.name for field in self.fields]

    @property
    def raw_columns(self) -> list[str]:
        """The source column names, in table order."""
        return [field.raw_name for field in self.fields]

    @property
    def schema(self) -> str:
        """The table schema as a DDL string."""
        return ", ".join(f"{field.name} {field.type.sql}" for field in self.fields)

    @property
    def required_headers(self) -> list[str]:
        """The required CSV header names, sorted."""
        return sorted(
            self.header(field.raw_name) for field in self.fields if field.required
        )

    def header(self, raw_name: str) -> str:
        """Return a raw column's CSV header name. ``COLLISION_ID`` is the same in all files."""
        separator = "_" if raw_name == "collision_id" else self.header_separator
        return raw_name.upper().replace("_", separator)

    def fields_of(self, *types: ValueType) -> list[Field]:
        """Return the fields whose type is one of ``types``."""
        return [field for field in self.fields if field.type in types]


_COMMON_CRASH_FIELDS = (
    Field("collision_id", ID),
    Field("crash_date", DATE),
    Field("crash_time", TIME),
)


def _vehicle_slot_fields(slot: int) -> tuple[Field, Field]:
    return (
        Field(f"vhc_{slot}_code", TEXT, f"vehicle_type_code_{slot}"),
        Field(f"contr_f_vhc_{slot}", TEXT, f"contributing_factor_vehicle_{slot}"),
    )


# Mappings from the published columns of the three downloads to their stored names and types.
CRASHES = Dataset(
    kind="C",
    name="crashes",
    record_id="collision_id",
    header_separator=" ",
    fields=(
        *_COMMON_CRASH_FIELDS,
        Field("borough", TEXT),
        Field("injured", INTEGER, "number_of_persons_injured"),
        Field("killed", INTEGER, "number_of_persons_killed"),
        *(field for slot in range(1, 5) for field in _vehicle_slot_fields(slot)),
        Field("latitude", DECIMAL, required=False),
        Field("longitude", DECIMAL, required=False),
        Field("on_street_name", TEXT, required=False),
        Field("cross_street_name", TEXT, required=False),
    ),
)

VEHICLES = Dataset(
    kind="V",
    name="vehicles",
    record_id="unique_id",
    fields=(
        Field("unique_id", ID),
        *_COMMON_CRASH_FIELDS,
        Field("vhc_type", TEXT, "vehicle_type"),
        Field("vhc_dmg", TEXT, "vehicle_damage"),
        Field("dr_sex", TEXT, "driver_sex"),
        Field("dr_lic_status", TEXT, "driver_license_status"),
        Field("vhc_year", INTEGER, "vehicle_year"),
        Field("vhc_occupants", INTEGER, "vehicle_occupants"),
        Field("state_reg", TEXT, "state_registration"),
        Field("contr_f", TEXT, "contributing_factor_1"),
    ),
)

PERSONS = Dataset(
    kind="P",
    name="persons",
    record_id="unique_id",
    fields=(
        Field("unique_id", ID),
        *_COMMON_CRASH_FIELDS,
        Field("ejection", TEXT),
        Field("body_inj", TEXT, "bodily_injury"),
        Field("person_inj", TEXT, "person_injury"),
        Field("pos_in_vhc", TEXT, "position_in_vehicle"),
        Field("safety_equip", TEXT, "safety_equipment"),
        Field("person_type", TEXT),
        Field("age", INTEGER, "person_age"),
        Field("sex", TEXT, "person_sex"),
        Field("emot_status", TEXT, "emotional_status"),
        Field("contr_f", TEXT, "contributing_factor_1"),
    ),
)

DATASETS = (CRASHES, VEHICLES, PERSONS)
DATASET_BY_KIND = {dataset.kind: dataset for dataset in DATASETS}

# The update feed delivers full crash reports, each with these two metadata columns.
UPDATE_METADATA_SCHEMA = "update_id bigint, received_at timestamp"
UPDATE_SCHEMA = f"{UPDATE_METADATA_SCHEMA}, {CRASHES.schema}"
# Among reports for the same crash, the latest by these columns takes precedence.
UPDATE_ORDER = ("received_at", "update_id")

# The default years covered by loads, marts and reports.
REPORTING_YEARS = range(2012, 2024)
