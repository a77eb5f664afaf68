"""Declared schemas. Nothing in the library infers a schema."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

#: The 27 columns of a feed record, in field order (field i fills column i).
RECORD_COLUMNS = [
    "GKGRECORDID", "DATE", "SourceCollectionIdentifier", "SourceCommonName",
    "DocumentIdentifier", "Counts", "V2Counts", "Themes", "V2Themes", "Locations",
    "V2Locations", "Persons", "V2Persons", "Organizations", "V2Organizations",
    "V2Tone", "Dates", "GCAM", "SharingImage", "RelatedImages", "SocialImageEmbeds",
    "SocialVideoEmbeds", "Quotations", "AllNames", "Amounts", "TranslationInfo", "Extras",
]

#: Typed record schema: DATE is a UTC timestamp, the collection id an int, all else text.
RECORD_SCHEMA = StructType(
    [
        StructField(
            name,
            TimestampType() if name == "DATE"
            else IntegerType() if name == "SourceCollectionIdentifier"
            else StringType(),
            True,
        )
        for name in RECORD_COLUMNS
    ]
)

#: Field positions the jobs read.
ID_FIELD = RECORD_COLUMNS.index("GKGRECORDID")
TIME_FIELD = RECORD_COLUMNS.index("DATE")
NAMES_FIELD = RECORD_COLUMNS.index("AllNames")

#: A table of segment lines: file, position in the file, raw bytes.
LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("line", BinaryType(), False),
    ]
)

#: Columns of a message topic, as Spark's Kafka source delivers them.
TOPIC_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
    ]
)

#: One saved daily result item.
RESULT_ITEM = StructType(
    [StructField("topic", StringType(), True), StructField("count", LongType(), True)]
)

#: A saved daily result line: ``data`` is the day as yyyy-MM-dd.
DAILY_RESULT_SCHEMA = StructType(
    [
        StructField("data", StringType(), True),
        StructField("result", ArrayType(RESULT_ITEM, True), True),
    ]
)

#: One item of an update batch sent to viewers.
UPDATE_ITEM = StructType(
    [StructField("name", StringType(), True), StructField("count", LongType(), True)]
)

#: Typed sensor reading.
SENSOR_SCHEMA = StructType(
    [
        StructField("sensorName", StringType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("numA", DoubleType(), True),
        StructField("numB", DoubleType(), True),
        StructField("numC", LongType(), True),
        StructField("numD", DoubleType(), True),
        StructField("numE", LongType(), True),
        StructField("numF", DoubleType(), True),
    ]
)

#: Header line of a sensor file.
SENSOR_HEADER = "sensorName,timestamp,numA,numB,numC,numD,numE,numF"
