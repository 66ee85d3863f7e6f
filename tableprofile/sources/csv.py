"""CSV text held in a column: records, fields, inferred types, clean names.

Uploaded files arrive as one string per file. Everything here runs inside the
JVM on that string -- regular expressions and higher-order array functions --
so a file is parsed, typed and renamed in the task that read it, with no
shuffle and no Python per row.

Dialect: comma separator; ``"`` quotes; inside quotes a doubled quote and a
backslash-quote both stand for one quote, and commas and line breaks are data;
records end at LF or CRLF; a leading U+FEFF is dropped; blank lines are not
records. The first record is the header. An empty field and a quoted empty
field are NULL; quoted spaces are kept; other text is kept exactly. Records
shorter than the header are padded with NULL and longer ones truncated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A quoted field. Possessive quantifiers keep the regex engine from
# backtracking (and from deep recursion) on long quoted text.
_QUOTED = r'"[^"\\]*+(?:(?:\\[\s\S]|"")[^"\\]*+)*+"'
# A field inside a body: quoted (with any stray text up to the separator) or plain.
_BODY_FIELD = rf'(?:{_QUOTED}[^,\n]*+|[^,\n]*+)'
# A record: fields separated by commas, up to an unquoted line feed.
RECORD_PATTERN = rf'{_BODY_FIELD}(?:,{_BODY_FIELD})*+'
# One field of a record that has a comma put in front of it.
FIELD_PATTERN = rf',({_QUOTED}[^,]*+|[^,]*+)'
_QUOTED_SPLIT = rf'^({_QUOTED})([\s\S]*)$'

# Type names that inference can give, narrowest kinds first.
INT, BIGINT, DECIMAL, DOUBLE, BOOLEAN, DATE, TIMESTAMP, STRING = range(1, 9)
_INTEGER_RE = r'^[+-]?[0-9]+$'
# One anchor in front of all choices: otherwise they are tried again at every character of a text.
_DOUBLE_RE = r'^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?:NaN|Infinity)|-?Inf)$'
_DATE_RE = r'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'
_TIMESTAMP_RE = r'^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$'
MAX_DECIMAL_DIGITS = 38


def _without_mark(body: Column) -> Column:
    return F.when(body.startswith("\ufeff"), F.substring(body, F.lit(2), F.length(body))).otherwise(body)


def split_records(body: Column) -> Column:
    """``array<string>``: the non-blank records of a CSV text, in order, CR of CRLF removed."""
    raw = F.regexp_extract_all(_without_mark(body), F.lit(RECORD_PATTERN), 0)
    stripped = F.transform(raw, lambda r: F.when(r.endswith("\r"), F.substring(r, F.lit(1), F.length(r) - 1))
                           .otherwise(r))
    return F.filter(stripped, lambda r: F.length(r) > 0)


def has_records(body: Column) -> Column:
    """Whether :func:`split_records` finds any record, and so a header, told without splitting the text."""
    return _without_mark(body).rlike(r'[^\r\n]|\r\r')


def unquote(field: Column) -> Column:
    """Field text as data: quotes removed and unescaped; empty becomes NULL."""
    quoted = F.regexp_extract(field, _QUOTED_SPLIT, 1)
    rest = F.regexp_extract(field, _QUOTED_SPLIT, 2)
    inner = F.substring(quoted, F.lit(2), F.length(quoted) - 2)
    unescaped = F.regexp_replace(inner, r'\\"|""', '"')
    value = F.when(field.startswith('"') & field.rlike(_QUOTED_SPLIT), F.concat(unescaped, rest)).otherwise(field)
    return F.nullif(value, F.lit(""))


def split_fields(record: Column) -> Column:
    """``array<string>``: the fields of one record, NULL for empty ones."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    # Most records hold no quotes, and splitting those at commas takes no patterns.
    plain = F.transform(F.split(record, ",", -1), lambda f: F.nullif(f, F.lit("")))
    return F.when(record.contains('"'), F.transform(raw, unquote)).otherwise(plain)


def parse_bodies(uploads: DataFrame, id_col: str = "upload_id", body_col: str = "body",
                 partitions: int | None = None) -> DataFrame:
    """``id, header array<string>, records array<array<string>>`` per CSV text.

    ``header`` holds the raw header fields (NULL for empty ones) and ``records``
    the raw fields of every data record, before padding or truncation. A text
    with no records gives a NULL header and no records.

    Parsing a text costs far more than moving it, and files of texts are read by
    few tasks, or hold large and small texts unevenly. So the texts are first
    dealt out over ``partitions`` tasks, by default ``spark.sql.shuffle.partitions``.
    """
    from tableprofile.session import computed_once

    partitions = partitions or int(uploads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    uploads = uploads.select(id_col, body_col).repartition(partitions)

    recs = split_records(F.col(body_col))
    parsed = computed_once(uploads.select(F.col(id_col), F.transform(recs, split_fields).alias("__recs")))
    return parsed.select(
        id_col,
        F.get(F.col("__recs"), 0).alias("header"),
        F.when(F.size("__recs") > 1, F.slice("__recs", 2, F.greatest(F.size("__recs") - 1, F.lit(1))))
        .otherwise(F.array().cast("array<array<string>>")).alias("records"))


def padded(record: Column, width: Column) -> Column:
    """A record cut or padded with NULL to ``width`` fields."""
    return F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.get(record, i))


def scan_fields(parsed: DataFrame, id_col: str = "upload_id") -> DataFrame:
    """``id, record_no, field_pos, value``: one row per field of every data record."""
    width = F.size("header")
    rows = (parsed.filter(F.col("header").isNotNull())
            .select(id_col, width.alias("__w"), F.posexplode("records").alias("__r", "__rec")))
    return rows.select(
        id_col, (F.col("__r") + 1).cast("bigint").alias("record_no"),
        F.posexplode(padded(F.col("__rec"), F.col("__w"))).alias("field_pos", "value")
    ).select(id_col, "record_no", F.col("field_pos").cast("int"), "value")


def header_names(header: Column) -> Column:
    """Header fields as column names: an empty name becomes ``_c<pos>``, and a name
    repeated ignoring case gets its position appended at every occurrence."""
    lowered = F.transform(header, lambda h: F.lower(h))
    return F.transform(header, lambda h, i: F.when(h.isNull(), F.concat(F.lit("_c"), i.cast("string")))
                       .when(F.size(F.filter(lowered, lambda x: x == F.lower(h))) > 1,
                             F.concat(h, i.cast("string")))
                       .otherwise(h))


# ---------------------------------------------------------------------------
# Type inference
# ---------------------------------------------------------------------------

def value_kind(v: Column) -> Column:
    """Narrowest kind that reads a field's text; 0 for NULL."""
    digits = F.length(F.regexp_replace(v, r'^[+-]', ''))

    def fits(kind, most):
        # A cast that fails is slow, so only texts that can fit are cast: those of at most
        # ``most`` characters (sign, digits and a line end) and those with leading zeros.
        return ((F.length(v) <= most) | v.rlike(r'^[+-]?0')) & v.try_cast(kind).isNotNull()

    integer = (F.when((F.length(v) <= 9) | fits("int", 13), F.lit(INT))
               .when(fits("bigint", 22), F.lit(BIGINT))
               .when(digits <= MAX_DECIMAL_DIGITS, F.lit(DECIMAL))
               .otherwise(F.lit(DOUBLE)))
    # Patterns are slow too, so each is tried only on texts that begin like its matches or are
    # as long as they can be, a line end included.
    begins_number = (v < ":") | v.startswith("N") | v.startswith("I")
    return (F.when(v.isNull(), F.lit(0))
            .when(begins_number & v.rlike(_INTEGER_RE), integer)
            .when(begins_number & v.rlike(_DOUBLE_RE), F.lit(DOUBLE))
            .when((F.length(v) <= 5) & F.lower(v).isin("true", "false"), F.lit(BOOLEAN))
            .when(F.length(v).between(10, 12) & v.rlike(_DATE_RE)
                  & F.try_to_date(v, "yyyy-MM-dd").isNotNull(), F.lit(DATE))
            .when(F.length(v).between(19, 21) & v.rlike(_TIMESTAMP_RE)
                  & F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(), F.lit(TIMESTAMP))
            .otherwise(F.lit(STRING)))


def decimal_digits(v: Column) -> Column:
    return F.when(v.rlike(_INTEGER_RE), F.length(F.regexp_replace(v, r'^[+-]', '')))


def merged_type(mask: Column, max_digits: Column) -> Column:
    """The type name that reads every kind whose bit is set in ``mask``.

    Integer kinds widen to the wider one, an integer with a double gives double,
    a date with a timestamp gives timestamp, any other mix gives string, and a
    column with no values is string. Bit 0 (NULL) is ignored.
    """
    def bits(*kinds):
        return sum(1 << k for k in kinds)

    def only(*allowed):
        return (mask.bitwiseAND(F.lit(~bits(0, *allowed)))) == 0

    def has(kind):
        return mask.bitwiseAND(F.lit(bits(kind))) != 0

    numeric = (F.when(has(DOUBLE), F.lit("double"))
               .when(has(DECIMAL), F.concat(F.lit("decimal("), max_digits.cast("string"), F.lit(",0)")))
               .when(has(BIGINT), F.lit("bigint"))
               .otherwise(F.lit("int")))
    return (F.when(only(), F.lit("string"))
            .when(only(INT, BIGINT, DECIMAL, DOUBLE), numeric)
            .when(only(BOOLEAN), F.lit("boolean"))
            .when(only(DATE, TIMESTAMP), F.when(has(TIMESTAMP), F.lit("timestamp")).otherwise(F.lit("date")))
            .otherwise(F.lit("string")))


def kind_masks(header: Column, records: Column) -> Column:
    """``array<int>``: per header column, a bit for every kind among its values.

    One pass over the records; every value is classified exactly once.
    """
    start = F.array_repeat(F.lit(0), F.size(header))

    def fields(r, acc):
        return F.when(F.size(r) > F.size(acc), F.slice(r, F.lit(1), F.size(acc))).otherwise(r)

    return F.aggregate(records, start, lambda acc, r: F.zip_with(
        acc, fields(r, acc), lambda m, v: m.bitwiseOR(F.call_function("shiftleft", F.lit(1), value_kind(v)))))


def infer_types(parsed: DataFrame, header_col: str = "header", records_col: str = "records",
                name: str = "types") -> DataFrame:
    """Adds ``name``: the inferred type of each header column, from all of its records.

    Digit counts are taken only for columns that hold integers too long for 64
    bits. NULL for texts without a header.
    """
    header, records = F.col(header_col), F.col(records_col)
    masks = kind_masks(header, records)

    def column_type(m, i):
        digits = F.when(m.bitwiseAND(F.lit(1 << DECIMAL)) != 0,
                        F.array_max(F.transform(records, lambda r: decimal_digits(F.get(r, i)))))
        return merged_type(m, F.coalesce(digits, F.lit(MAX_DECIMAL_DIGITS)))

    from tableprofile.session import computed_once

    types = F.transform(masks, column_type)
    return computed_once(parsed.withColumn(name, F.when(header.isNotNull(), types)))


def typed_value(v: Column, spark_type: Column) -> dict[str, Column]:
    """Text and ordering values of a field once stored as ``spark_type``.

    ``text`` is what a cast of the stored value to string gives; ``num`` a double
    for numeric types; ``day`` the date of a ``date`` column. The same casts
    write the stored copy, so the profile of the text equals that of the copy.
    """
    is_decimal = spark_type.startswith("decimal")
    as_double = v.try_cast("double")
    text = (F.when(spark_type == "int", v.try_cast("int").cast("string"))
            .when(spark_type == "bigint", v.try_cast("bigint").cast("string"))
            .when(is_decimal, v.try_cast("decimal(38,0)").cast("string"))
            .when(spark_type == "double", as_double.cast("string"))
            .when(spark_type == "boolean", v.try_cast("boolean").cast("string"))
            .when(spark_type == "date", F.try_to_date(v, "yyyy-MM-dd").cast("string"))
            .when(spark_type == "timestamp",
                  F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss")).cast("string"))
            .otherwise(v))
    numeric = spark_type.isin("int", "bigint", "double") | is_decimal
    num = F.when(numeric, as_double + F.lit(0.0))
    day = F.when(spark_type == "date", F.try_to_date(v, "yyyy-MM-dd"))
    return {"text": text, "num": num, "day": day}


def identity_text(v: Column, spark_type: Column) -> Column:
    """Text used as the identity of a stored value: -0.0 reads as 0.0."""
    return F.when(spark_type == "double", (v.try_cast("double") + F.lit(0.0)).cast("string")) \
        .otherwise(typed_value(v, spark_type)["text"])


def read_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Reads CSV files with a header row and inferred types, as Spark's reader does.

    Quoted fields may span lines (``multiLine``); other reader options pass
    through. A missing path raises.
    """
    opts = {"header": "true", "inferSchema": "true", "multiLine": "true"}
    opts.update({k: str(v).lower() if isinstance(v, bool) else str(v) for k, v in options.items()})
    return spark.read.options(**opts).csv(path)
