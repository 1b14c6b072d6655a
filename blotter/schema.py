"""Explicit schemas for the raw, staged and cleaned report tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def make_schema(**field_types: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas into one schema."""
    return StructType([field for schema in schemas for field in schema])


def to_string_schema(schema: StructType) -> StructType:
    """Return the schema with every field typed as a string, to match raw JSON and CSV input."""
    return make_schema(**dict.fromkeys(schema.names, TEXT))


# Schema of a report as published by the source.
SOURCE_SCHEMA = make_schema(
    dr_no=TEXT,
    date_rptd=DATE,
    date_occ=DATE,
    time_occ=TEXT,
    area=TEXT,
    area_name=TEXT,
    rpt_dist_no=TEXT,
    part_1_2=INT,
    crm_cd=INT,
    crm_cd_desc=TEXT,
    mocodes=TEXT,
    vict_age=INT,
    vict_sex=TEXT,
    vict_descent=TEXT,
    premis_cd=TEXT,
    premis_desc=TEXT,
    status=TEXT,
    status_desc=TEXT,
    crm_cd_1=TEXT,
    crm_cd_2=TEXT,
    crm_cd_3=TEXT,
    crm_cd_4=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    weapon_used_cd=TEXT,
    weapon_desc=TEXT,
    cross_street=TEXT,
    location=TEXT,
)
SOURCE_COLUMNS = tuple(SOURCE_SCHEMA.names)

STAGING_SCHEMA = concat_schemas(make_schema(id=LONG, _c0=INT), SOURCE_SCHEMA)
# Rows loaded from the feed have lineage columns that identify their source extract.
STAGING_LINEAGE_SCHEMA = concat_schemas(
    STAGING_SCHEMA, make_schema(extract_id=LONG, run_date=DATE)
)
UPDATE_SCHEMA = concat_schemas(
    make_schema(update_id=LONG, published_at=TIMESTAMP), SOURCE_SCHEMA
)
RESPONSE_SCHEMA = make_schema(
    reply_id=LONG,
    extract_id=LONG,
    run_date=DATE,
    batch_size=INT,
    page_no=INT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=TEXT,
)
EXPORT_LINE_SCHEMA = make_schema(file_id=LONG, line_no=LONG, line_text=TEXT)
RESIDENTS_SCHEMA = make_schema(area=TEXT, residents=LONG)

# Maximum string column lengths, in characters, from the staging table definition.
DEFAULT_TEXT_WIDTH = 255
TEXT_WIDTHS = {
    "dr_no": 10,
    "time_occ": 50,
    "area": 10,
    "rpt_dist_no": 30,
    "vict_sex": 10,
    "vict_descent": 20,
}

# Source columns renamed for readability during cleaning.
COLUMN_RENAMES = {
    "date_rptd": "date_reported",
    "date_occ": "date_occurred",
    "time_occ": "time_occurred",
    "area": "area_code",
    "crm_cd": "crime_code",
    "crm_cd_desc": "crime_description",
    "mocodes": "modus_operandi",
    "vict_age": "victim_age",
    "vict_sex": "victim_gender",
    "vict_descent": "victim_descent",
    "premis_desc": "crime_location",
    "status_desc": "case_status",
    "lat": "latitude",
    "lon": "longitude",
    "weapon_desc": "weapon_description",
    "location": "street_address",
}

# Code columns dropped during cleaning.
DROPPED_COLUMNS = (
    "premis_cd",
    "status",
    "crm_cd_1",
    "crm_cd_2",
    "crm_cd_3",
    "crm_cd_4",
    "weapon_used_cd",
)

# Maps each non-derived cleaned column to its source column.
CLEANED_TO_SOURCE = {
    COLUMN_RENAMES.get(name, name): name
    for name in SOURCE_COLUMNS
    if name not in DROPPED_COLUMNS
}

CLEANED_SCHEMA = concat_schemas(
    make_schema(
        **{
            name: SOURCE_SCHEMA[source].dataType
            for name, source in CLEANED_TO_SOURCE.items()
        }
    ),
    make_schema(
        age_group=TEXT,
        delay=INT,
        delay_category=TEXT,
        week_period=DATE,
        month_period=DATE,
        time_slot=TEXT,
    ),
)
CLEANED_COLUMNS = tuple(CLEANED_SCHEMA.names)
