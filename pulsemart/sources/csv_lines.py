"""Strict, typed CSV parsing that tracks the source file and line number of each record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from pulsemart.operators.joins import broadcast_if_small
from pulsemart.operators.ordering import add_running_totals
from pulsemart.sources.workspace import materialize

# Valid field formats by data type. Without these, Spark's CSV reader would also accept "1e3",
# "NaN", "12d" and padded numbers.
_NUMBER_PATTERNS = {
    LongType(): r"-?[0-9]++",
    DoubleType(): r"-?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)",
}
_TEXT_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'

_CORRUPT_RECORD_COLUMN = "_unreadable"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_id``, ``file_name``, ``line_no`` and ``line_text``.

    ``line_no`` starts at 1 in each file; ``line_id`` is sequential across all files in name order.
    Large files are still read in parallel blocks: offsets come from running totals of the per-block
    line counts, so the lines themselves are not shuffled.
    """
    block_key = ["file_name", "block"]
    lines = materialize(
        spark.read.text(path).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS read_order",
            "value AS line_text",
        )
    )
    block_stats = lines.groupBy(*block_key).agg(
        F.count("*").alias("n"), F.max("read_order").alias("last")
    )
    file_offsets = add_running_totals(
        materialize(block_stats), ["file_name"], ["block"], sums={"last_no": "n"}
    )
    block_offsets = materialize(
        add_running_totals(file_offsets, [], block_key, sums={"last_id": "n"})
    )
    return lines.join(broadcast_if_small(block_offsets), block_key).selectExpr(
        "last_id - (last - read_order) AS line_id",
        "file_name",
        "last_no - (last - read_order) AS line_no",
        "line_text",
    )


def parse_lines(lines: DataFrame, schema: StructType, required: str) -> DataFrame:
    """Validate each line, adding a ``status`` column and the typed fields of valid lines.

    Line 1 (the header) and blank lines are ``skipped``. A line is ``good`` if it has exactly the
    schema's fields, each is empty or valid for its type, and the ``required`` field is not null.
    All other lines are ``malformed``, and only those retain ``line_text``. Empty fields become null.
    """
    line_pattern = (
        r"\A" + ",".join(_field_pattern(field.dataType) for field in schema) + r"\z"
    )
    is_skipped = F.expr("line_no = 1 OR trim(line_text) = ''")
    parsed_fields = F.from_csv(
        "line_text",
        StructType(
            [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
        ).simpleString(),
        {"escape": '"', "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    is_valid = F.expr(
        f"_fields.{required} IS NOT NULL AND _fields.{_CORRUPT_RECORD_COLUMN} IS NULL"
    )
    return (
        lines.withColumn(
            "_fields",
            F.when(~is_skipped & F.col("line_text").rlike(line_pattern), parsed_fields),
        )
        .withColumn(
            "status",
            F.when(is_skipped, "skipped").when(is_valid, "good").otherwise("malformed"),
        )
        .withColumn("line_text", F.expr("if(status = 'malformed', line_text, NULL)"))
        .selectExpr(
            *lines.columns,
            "status",
            *(
                f"if(status = 'good', _fields.{name}, NULL) AS {name}"
                for name in schema.names
            ),
        )
    )


def _field_pattern(data_type: DataType) -> str:
    if data_type == StringType():
        return _TEXT_PATTERN
    number_pattern = _NUMBER_PATTERNS[data_type]
    return f'(?:{number_pattern}|"(?:{number_pattern})?")?+'
