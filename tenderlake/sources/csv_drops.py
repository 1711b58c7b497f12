"""Parse downloaded CSV files, tolerating file name and header drift.

Files arrive in chunks, one per row, each with its own header. Spark's CSV source requires a single
schema per read and cannot distinguish long records from short ones, so chunks are parsed with
regular expressions, without a shuffle. Python UDFs only match names, once per chunk, and avoid
pandas and Arrow, which would dominate each worker's memory usage.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    get,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    udf,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tenderlake.functions.text import fold_name
from tenderlake.sources.schemas import SOURCES

# A quote is special only at the start of a field. Possessive quantifiers prevent backtracking, so
# matching takes linear time and stack usage does not grow with field length.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^;\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){FIELD_PATTERN}(?:;{FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\N{BOM}"

_TARGETS_BY_FILE_NAME = {
    fold_name(source.file_name): name for name, source in SOURCES.items()
}
_HEADERS = {
    name: {column: fold_name(header) for column, header in source.headers.items()}
    for name, source in SOURCES.items()
}
_FIELD_COLUMNS = [f"field_{i}" for i in range(max(map(len, _HEADERS.values())))]
_HEADER_LAYOUT_SCHEMA = StructType(
    [
        StructField("places", ArrayType(IntegerType())),
        StructField("missing", ArrayType(StringType())),
    ]
)


def with_target(chunks: DataFrame) -> DataFrame:
    """Add `target`: the staging table that a chunk belongs to, or null for an unknown file."""
    return chunks.withColumn("target", _get_target_table("file_name"))


def read_records(chunks: DataFrame) -> DataFrame:
    """Parse chunks with a known target into one row per header or data record.

    `kept` is false for records with too many fields; short records are padded with nulls. `issue`
    and `subjects` describe any parsing problem. Use `to_staging_rows` to select one table's rows.
    """
    text = col("csv_text")
    text = when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)
    metadata_cols = ["period", "fetched_at", "target"]
    header = transform(
        _split_fields(regexp_extract("text", _RECORD_PATTERN, 0)), _unquote
    )
    records = (
        chunks.select(*metadata_cols, text.alias("text"))
        .withColumn("header", header)
        .withColumns(
            {
                "width": size("header"),
                "layout": _resolve_header_layout("target", "header"),
            }
        )
        .select(
            *metadata_cols,
            "width",
            "layout.*",
            posexplode_outer(regexp_extract_all("text", lit(_RECORD_PATTERN), 0)),
        )
        .withColumn("cells", when(col("pos") > 0, _split_fields(col("col"))))
    )
    projected = records.select(
        *metadata_cols,
        "missing",
        (array_size("cells") - col("width")).alias("surplus"),
        *(
            get("cells", get("places", i)).alias(name)
            for i, name in enumerate(_FIELD_COLUMNS)
        ),
    )

    field_count_diff = col("surplus")
    issue = (
        when(field_count_diff.isNull() & (size("missing") > 0), "missing_column")
        .when(field_count_diff > 0, "long_record")
        .when(field_count_diff < 0, "short_record")
    )
    subjects = when(field_count_diff.isNull(), col("missing")).when(
        field_count_diff != 0, array("target")
    )
    return projected.select(
        *metadata_cols,
        (field_count_diff <= 0).alias("kept"),
        issue.alias("issue"),
        subjects.alias("subjects"),
        *(_unquote(col(name)).alias(name) for name in _FIELD_COLUMNS),
    )


def to_staging_rows(records: DataFrame, target: str) -> DataFrame:
    """Return the valid records for one staging table, in its declared schema."""
    valid_records = records.where((col("target") == target) & col("kept"))
    columns = SOURCES[target].columns
    return valid_records.select(*_FIELD_COLUMNS[: len(columns)], "period").toDF(
        *columns, "period"
    )


@udf(StringType(), useArrow=False)
def _get_target_table(file_name: str) -> str | None:
    return _TARGETS_BY_FILE_NAME.get(fold_name(file_name))


@udf(_HEADER_LAYOUT_SCHEMA, useArrow=False)
def _resolve_header_layout(
    target: str, header: list[str | None]
) -> tuple[list[int], list[str]]:
    """Return each declared column's last header index (-1 if absent) and the missing columns."""
    header_indices = {fold_name(name or ""): index for index, name in enumerate(header)}
    indices = {
        column: header_indices.get(name, -1)
        for column, name in _HEADERS[target].items()
    }
    missing = [f"{target}.{column}" for column, index in indices.items() if index < 0]
    return list(indices.values()), missing


def _split_fields(record: Column) -> Column:
    regex_fields = regexp_extract_all(
        concat(record, lit(";")), lit(f"({FIELD_PATTERN});"), 1
    )
    return when(record.contains('"'), regex_fields).otherwise(split(record, ";"))


def _unquote(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    is_quoted = cell.startswith('"') & cell.endswith('"') & (cell != '"')
    return when(cell.isin("", '""'), None).when(is_quoted, unquoted).otherwise(cell)
