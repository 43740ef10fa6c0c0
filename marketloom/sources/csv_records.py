"""Parse raw CSV files into records and fields, using the same grammar regardless of file size.

A record ends at LF or CRLF outside quotes, and empty lines are skipped. A quote starts a quoted
field only as its first character, and is a literal elsewhere. An unclosed quote merges no lines.

Spark's CSV reader applies one header to all files, and supports multiline records only by reading
each file in a single task. Here, tasks read blocks of lines. A first pass finds each block's header
and initial quote state, so only blocks that contain multiline records need to be shuffled.
"""

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from marketloom.operators.joins import union_by_name
from marketloom.runtime import materialize

MALFORMED_COLUMN = "_irregular_record"
MAX_HEADERS = 256

# Possessive quantifiers keep matching in linear time and constant stack space for any line length.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
# A well-formed field is either fully quoted with inner quotes doubled, or contains no quotes.
FIELD_PATTERN = rf'"{_QUOTED_CONTENT_PATTERN}"|[^",]*+'

_VALID_RECORD_PATTERN = rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"
_NEXT_FIELD_PATTERN = rf'\G(?:"({_QUOTED_CONTENT_PATTERN})")?([^,]*+),'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as string columns, parsing each file with its own header.

    The extra ``MALFORMED_COLUMN`` flags invalid quoting and field counts that differ from the header.
    """
    lines = _read_lines(spark, path)
    blocks = materialize(_summarize_blocks(lines))
    header_groups = blocks.filter(F.isnotnull("header")).groupBy("header")
    header_groups = header_groups.agg(
        F.min("file").alias("file"), F.collect_set("broken").alias("routes")
    )
    header_groups = header_groups.orderBy("file").take(MAX_HEADERS + 1)
    if not header_groups:
        raise FileNotFoundError(f"No CSV file with a header at {path}")
    if len(header_groups) > MAX_HEADERS:
        raise ValueError(
            f"The files at {path} have more than {MAX_HEADERS} different headers"
        )

    headers = [group.header for group in header_groups]
    blocks = blocks.withColumn(
        "header", F.array_position(F.lit(headers), F.col("header")) - 1
    )
    in_block_range = F.col("serial").between(F.col("first"), F.col("last"))
    input_changed_error = F.raise_error(
        f"The files at {path} or the settings that split them have changed"
    )

    def get_data_lines(multiline: bool) -> DataFrame:
        line_filter = (F.col("broken") == multiline) & (
            F.col("serial") != F.col("header_serial")
        )
        joined = lines.join(blocks, ["file", "start"], "left")
        return joined.filter(
            F.when(in_block_range, line_filter).otherwise(input_changed_error)
        )

    records = union_by_name(
        (
            _assemble_multiline_records(get_data_lines(True))
            if multiline
            else get_data_lines(False)["header", "text"]
        )
        for multiline in {flag for group in header_groups for flag in group.routes}
    )
    return _split_fields(records, [_parse_column_names(header) for header in headers])


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    # Both passes must see the same file splits, even if executors are added or removed in between.
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("text"),
    )


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Flag lines that end inside quotes when starting outside (``opens``) or inside (``stays``)."""
    text = F.col("text")
    opens_quote = text.contains('"') & text.rlike(_UNCLOSED_QUOTE_PATTERN)
    stays_quoted = ~text.contains('"') | F.concat(F.lit('"'), text).rlike(
        _UNCLOSED_QUOTE_PATTERN
    )
    transitions = lines.withColumns({"opens": opens_quote, "stays": stays_quoted})
    return transitions.withColumn("resets", F.col("opens") == F.col("stays"))


def _with_quote_state(
    df: DataFrame, toggle_count: Column, window: WindowSpec
) -> DataFrame:
    """Add an ``inside`` column that flags lines or blocks starting inside quotes.

    ``toggle_count`` is the number of quote state changes in a row. A row with ``resets`` set
    discards the toggles of all preceding rows.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    with_counts = df.withColumn(
        "before", F.zeroifnull(F.sum(toggle_count).over(preceding_window))
    )
    count_at_reset = F.zeroifnull(
        F.max(F.when(F.col("resets"), F.col("before"))).over(preceding_window)
    )
    return with_counts.withColumn("inside", (F.col("before") - count_at_reset) % 2 == 1)


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Return one row per block, with ``broken`` set if the block has lines to merge.

    Lines up to ``closes_at`` may complete a record that began in an earlier block, whose ``first``
    is given by ``origin``.
    """
    line_id, block_start, opens_quote, stays_quoted = map(
        F.col, ("serial", "start", "opens", "stays")
    )
    non_empty_line_id = F.when(~F.col("text").isin("", "\r"), line_id)
    blocks = (
        _with_quote_transitions(lines)
        .groupBy("file", "start")
        .agg(
            F.min(line_id).alias("first"),
            F.max(line_id).alias("last"),
            F.min(non_empty_line_id).alias("top_serial"),
            F.min_by("text", non_empty_line_id).alias("top"),
            F.min(F.when(~stays_quoted, line_id)).alias("closes_at"),
            F.max(F.when(F.col("resets"), line_id)).alias("last_reset"),
            F.collect_list(F.when(opens_quote, line_id)).alias("openers"),
        )
        .withColumn("resets", F.isnotnull("last_reset"))
    )
    toggle_count = F.size(
        F.filter(
            "openers", lambda opener_id: opener_id >= F.coalesce("last_reset", "first")
        )
    )
    window = Window.partitionBy("file").orderBy("start")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    file_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    starts_in_quotes = F.col("inside")
    closes_quote = F.isnotnull("closes_at")
    will_close = (
        F.max(F.when(closes_quote, block_start).otherwise(-1)).over(file_window)
        >= block_start
    )
    origin = F.last(
        F.when(~starts_in_quotes | closes_quote, F.col("first")), ignorenulls=True
    ).over(preceding_window)
    return _with_quote_state(blocks, toggle_count, window).select(
        "file",
        "start",
        "first",
        "last",
        F.first("top", ignorenulls=True).over(file_window).alias("header"),
        F.first("top_serial", ignorenulls=True)
        .over(file_window)
        .alias("header_serial"),
        F.when(starts_in_quotes, will_close)
        .otherwise(F.size("openers") > 0)
        .alias("broken"),
        F.when(starts_in_quotes, origin).alias("origin"),
        F.coalesce("closes_at", "last").alias("closes_at"),
    )


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into ``header, text`` records, partitioned by the block where each record starts."""
    start_block = F.coalesce(
        F.when(F.col("serial") <= F.col("closes_at"), F.col("origin")), "first"
    )
    keyed_lines = _with_quote_transitions(lines).withColumn("home", start_block)
    window = Window.partitionBy("home").orderBy("start", "serial")
    starts_in_quotes = F.col("inside")
    with_state = _with_quote_state(keyed_lines, F.col("opens").cast("int"), window)
    ends_in_quotes = F.when(starts_in_quotes, F.col("stays")).otherwise(F.col("opens"))

    sorted_lines = F.sort_array(F.collect_list(F.struct("start", "serial", "text")))[
        "text"
    ]
    is_unclosed = F.bool_and(ends_in_quotes)
    texts = F.when(is_unclosed, sorted_lines).otherwise(
        F.array(F.array_join(sorted_lines, "\n"))
    )
    multiline_records = (
        with_state.filter(starts_in_quotes | ends_in_quotes)
        .withColumn("record", F.count_if(~starts_in_quotes).over(window))
        .groupBy("home", "record", "header")
        .agg(texts.alias("texts"))
        .select("header", F.explode("texts").alias("text"))
    )
    return (
        with_state.filter(~starts_in_quotes & ~ends_in_quotes)
        .select("header", "text")
        .union(multiline_records)
    )


def _split_fields(records: DataFrame, headers: list[list[str]]) -> DataFrame:
    text = F.col("text")
    header_index = F.col("header").cast("int")
    without_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    terminated = F.concat(text, F.lit(","))
    parts = [
        F.regexp_extract_all(terminated, F.lit(_NEXT_FIELD_PATTERN), group)
        for group in (1, 2)
    ]
    unquoted = F.zip_with(
        *parts, lambda a, b: F.concat(F.replace(a, F.lit('""'), F.lit('"')), b)
    )
    fields = F.when(text.contains('"'), unquoted).otherwise(F.split(text, ","))
    non_empty = records.filter(~text.isin("", "\r")).withColumn("text", without_cr)
    # A generator expression runs the split once; filter pushdown would otherwise duplicate it.
    with_fields = non_empty.withColumn("fields", F.explode_outer(F.array(fields)))

    position_maps = [
        {name.lower(): index for index, name in enumerate(names)} for names in headers
    ]
    columns = {}
    for name in (name for names in headers for name in names):
        position = F.lit(
            [positions.get(name.lower(), -1) for positions in position_maps]
        )[header_index]
        columns.setdefault(name.lower(), F.get("fields", position).alias(name))
    wrong_field_count = (
        F.size("fields") != F.lit([len(names) for names in headers])[header_index]
    )
    malformed_quoting = text.contains('"') & ~text.rlike(_VALID_RECORD_PATTERN)
    return with_fields.select(
        *columns.values(),
        (wrong_field_count | malformed_quoting).alias(MALFORMED_COLUMN),
    )


def _parse_column_names(header: str) -> list[str]:
    """Parse a header into column names, suffixing empty or duplicate names with their position."""
    try:
        names = next(csv.reader([header], strict=True))
    except csv.Error as error:
        raise ValueError(f"The header {header[:200]!r} is malformed") from error
    lowercase_names = [name.lower() for name in names]
    return [
        (
            name
            if name and lowercase_names.index(name.lower()) == position
            else f"{name}_{position}"
        )
        for position, name in enumerate(names)
    ]
