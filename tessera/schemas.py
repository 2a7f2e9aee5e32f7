"""Fixed schemas of the source tables and of the report's intermediate tables."""

from pyspark.sql import types as T

CLASSIFICATION = T.StructType([
    T.StructField("tenant", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

CASE_FILE = T.StructType([
    T.StructField("tenant", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("creation_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("identifier", T.StringType()),
    T.StructField("classification_id", T.LongType()),
    T.StructField("active", T.IntegerType()),
])

APPLICANT = T.StructType([
    T.StructField("tenant", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("father_last_name", T.StringType()),
    T.StructField("mother_last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone_number", T.StringType()),
])

FILE_METADATA = T.StructType([
    T.StructField("tenant", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("active", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

FILE_CHANGES = T.StructType([
    T.StructField("tenant", T.StringType()),
    T.StructField("change_id", T.LongType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("code", T.StringType()),
    T.StructField("creation_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("identifier", T.StringType()),
    T.StructField("classification_id", T.LongType()),
    T.StructField("active", T.IntegerType()),
    T.StructField("changed_at", T.TimestampType()),
])

SOURCE_SCHEMAS = {
    "classification": CLASSIFICATION,
    "case_file": CASE_FILE,
    "applicant": APPLICANT,
    "file_metadata": FILE_METADATA,
    "file_changes": FILE_CHANGES,
}

# The four tables one report run reads.
REPORT_TABLES = ("classification", "case_file", "applicant", "file_metadata")

LAYOUT_KEY = ("tenant", "pais", "code", "creation_date", "status")

# Header of the four fixed report columns, in sheet order.
FIXED_HEADER = ("Pais", "Code", "CreationDate", "Status")
