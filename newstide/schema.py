"""Explicit schemas for records, tables and results. No schema is inferred from data."""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 27 fields of a record, in the order they appear in a record file.
RECORD_FIELDS = (
    "record_id",
    "date_text",
    "source_collection",
    "source_common_name",
    "document_identifier",
    "counts",
    "v2_counts",
    "themes",
    "v2_themes",
    "locations",
    "v2_locations",
    "persons",
    "v2_persons",
    "organizations",
    "v2_organizations",
    "v2_tone",
    "dates",
    "gcam",
    "sharing_image",
    "related_images",
    "social_image_embeds",
    "social_video_embeds",
    "quotations",
    "all_names",
    "amounts",
    "translation_info",
    "extras",
)

TIME_INDEX = RECORD_FIELDS.index("date_text")
COLLECTION_INDEX = RECORD_FIELDS.index("source_collection")
NAMES_INDEX = RECORD_FIELDS.index("all_names")

FIELD_SEPARATOR = "\t"
RECORD_FILE_SUFFIX = ".gkg.csv"

RECORD_SCHEMA = StructType(
    [
        StructField(
            name, IntegerType() if name == "source_collection" else StringType()
        )
        for name in RECORD_FIELDS
    ]
)
DELIVERED_RECORD_SCHEMA = StructType(
    [*RECORD_SCHEMA.fields, StructField("arrived_at", TimestampType())]
)
TYPED_RECORD_SCHEMA = StructType(
    [
        StructField("date", DateType()) if field.name == "date_text" else field
        for field in RECORD_SCHEMA
    ]
)
REJECTED_LINE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("file_name", "line_text", "reason")]
)

# Default number of topics in a published ranking.
DEFAULT_TOP_K = 10

ENTRIES_TYPE = "array<struct<topic:string,count:bigint>>"
RESULT_SCHEMA = f"date date, result {ENTRIES_TYPE}"
ENCODED_RESULT_SCHEMA = "date date, result array<string>"

# Entry type used by legacy consumers. Reading a count that overflows 32 bits with it fails.
INT_ENTRIES_TYPE = "array<struct<topic:string,count:int>>"

DAILY_COUNTS_SCHEMA = "date date, topic string, count bigint"
