"""Parse CSV records into typed rows using the declared schemas, with a rejection reason for each malformed record.

The dialect matches database exports: double quotes enclose commas, line breaks and doubled quotes,
backslashes are literal, an unquoted empty field is null and a quoted one is an empty string.
Spark's CSV reader cannot distinguish the last two without reserving another string as a null marker,
and does not report why a record is malformed, so fields are split with built-in string functions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.sources.schemas import MONEY, SOURCES, TIME, SourceTable

# A field and its trailing comma. Possessive quantifiers keep matching linear and avoid stack overflow on long comments.
FIELD_PATTERN = r'((?:"[^"]*+"|[^",]++)*+),'

# Validation patterns for types where a cast alone is too lenient ("NaN", "1d", a bare year).
NUMBER_PATTERN = r"[+-]?(\d++\.?\d*+|\.\d++)"
TYPE_PATTERNS = {
    "double": NUMBER_PATTERN + r"([eE][+-]?\d\d?)?",
    MONEY: NUMBER_PATTERN,
    TIME: r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?",
}


def has_open_quote(text_column: str) -> Column:
    """Check whether `text_column` contains an odd number of quote characters."""
    return F.expr(
        f"""(octet_length({text_column}) - octet_length(replace({text_column}, '"'))) % 2 = 1"""
    )


def _parse_field_sql(field_sql: str, data_type: str) -> str:
    """Build SQL that casts a field to `data_type`, yielding null for invalid values."""
    if data_type in TYPE_PATTERNS:
        field_sql = rf"IF({field_sql} RLIKE r'\A{TYPE_PATTERNS[data_type]}\z', {field_sql}, NULL)"
    return f"try_cast({field_sql} AS {data_type})"


def typed_column_exprs(table: SourceTable) -> dict[str, str]:
    """Map each exported column to SQL that extracts and casts its value from a valid record's `fields`."""
    columns = enumerate(table.exported_columns.items())
    return {
        name: f"try_cast(get(fields, {position}) AS {data_type})"
        for position, (name, data_type) in columns
    }


def case_by_table(build_expr: Callable[[SourceTable], str]) -> str:
    """Build a SQL CASE expression on `table_name`, so that all tables are handled in one scan."""
    branches = [
        f"WHEN '{name}' THEN {build_expr(table)}" for name, table in SOURCES.items()
    ]
    return f"CASE table_name {' '.join(branches)} END"


def _split_fields(text_column: str) -> Column:
    """Split a record into unquoted fields, or return null if it has an unclosed quote."""
    has_quotes = F.contains(F.col(text_column), F.lit('"'))
    raw_fields = F.when(~has_quotes, F.split(text_column, ",")).when(
        ~has_open_quote(text_column),
        F.regexp_extract_all(F.concat(text_column, F.lit(",")), F.lit(FIELD_PATTERN)),
    )

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"') & field.endswith('"'), unescaped).when(
            field != "", field
        )

    return F.transform(raw_fields, unquote)


def _column_layout_sql(table: SourceTable) -> str:
    columns = [
        f"struct('{name}' AS name, '{data_type}' AS kind)"
        for name, data_type in table.exported_columns.items()
    ]
    return f"array({', '.join(columns)})"


def _verdict() -> Column:
    """Validate a record's `fields`, returning a single-element array with its `reason` and `column_name`."""
    data_types = sorted(
        {
            data_type
            for table in SOURCES.values()
            for data_type in table.exported_columns.values()
        }
        - {"string"}
    )
    type_checks = " ".join(
        f"WHEN '{data_type}' THEN {_parse_field_sql('field', data_type)} IS NULL"
        for data_type in data_types
    )
    invalid_columns = f"""array_compact(zip_with(fields, {case_by_table(_column_layout_sql)}, (field, declared) ->
        IF(field IS NOT NULL AND CASE declared.kind WHEN 'string' THEN FALSE {type_checks} END, declared.name, NULL)))"""
    return F.expr(f"""transform(array(get({invalid_columns}, 0)), bad -> CASE
            WHEN fields IS NULL THEN struct(IF(has_text, 'open_quote', 'too_long') AS reason, NULL AS column_name)
            WHEN size(fields) != size({case_by_table(_column_layout_sql)}) THEN struct('field_count' AS reason, NULL AS column_name)
            ELSE struct(IF(bad IS NULL, NULL, 'bad_value') AS reason, bad AS column_name)
        END)""")


def parse_records(records: DataFrame) -> DataFrame:
    """Replace `record_text` with parsed `fields` and validate them against the schema for `table_name`.

    `reason` is 'open_quote', 'field_count', 'bad_value', 'too_long' for a record whose text was omitted, or
    null for a valid record. For 'bad_value', `column_name` is the first invalid column. Records from
    unknown tables are dropped.
    """
    # Generators block predicate pushdown, so each record is split and validated only once.
    known_records = records.filter(F.col("table_name").isin(*SOURCES)).withColumn(
        "has_text", F.isnotnull("record_text")
    )
    split_records = known_records.withColumn(
        "fields", F.explode(F.array(_split_fields("record_text")))
    ).drop("record_text")
    return split_records.select("*", F.inline(_verdict())).drop("has_text")


def to_typed_rows(
    parsed_records: DataFrame, table: SourceTable, *passthrough_columns: str
) -> DataFrame:
    """Select `passthrough_columns` followed by the typed exported columns from the valid records of `table`."""
    valid_records = parsed_records.filter(
        (F.col("table_name") == table.name) & F.isnull("reason")
    )
    return valid_records.selectExpr(
        *passthrough_columns,
        *[f"{expr} AS {name}" for name, expr in typed_column_exprs(table).items()],
    )
