"""CSV files that landed as text lines: record assembly, field splitting, typing.

The landing table holds every physical line of every dropped file as
``(file_name, line_no, line)``.  A CSV record normally is one line, but a
quoted field may contain line breaks, so a record goes on while a line ends
inside quotes.  Only a quote at the start of a field opens quotes; one inside
a plain field, as in ``14" laptop``, is text.

Whether a line ends inside quotes depends on how it begins, and so on all lines
before it.  A window per file would put a whole file in one task, so the
answer is worked out in two levels: each line tells how it ends for both ways
to begin, a window inside each fixed-size chunk of lines combines these, and
a small window over the chunks of a file carries the state from chunk to
chunk.  No task sees more than one chunk of lines.

Fields are split by Spark's CSV parser.  Spaces outside quotes go, a doubled
quote inside quotes is one literal quote, and an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartograph.schemas import PURCHASE_COLUMNS, SURVEY_COLUMNS

# Lines per chunk of the two-level search for record starts.
CHUNK_LINES = 65_536

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"

# Text up to and with the quote that closes a quoted field, and what follows
# it in the same field.
_TO_CLOSING = r'[^"]*+(?:""[^"]*+)*+"[^,]*+'
_CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "true",
                "ignoreTrailingWhiteSpace": "true", "mode": "PERMISSIVE",
                "columnNameOfCorruptRecord": "_malformed"}


def _without_quoted_fields(text: Column) -> Column:
    """``text``, which begins outside quotes, with its closed quoted fields emptied."""
    return F.regexp_replace(text, f'(^|,) *+"{_TO_CLOSING}', "$1")


def _opens(text: Column) -> Column:
    """Whether ``text``, which begins outside quotes, ends inside them."""
    return _without_quoted_fields(text).rlike('(^|,) *"')


def _after(entering: Column, latest: Column, swaps: Column) -> Column:
    """The state after lines that last set it to ``latest`` and swapped it ``swaps`` times."""
    return (F.coalesce(latest, entering) + swaps) % 2


def assemble_records(lines: DataFrame, header_lines: int = 1,
                     chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Group physical lines into CSV records.

    Returns ``(file_name, line_no, record, closed)`` where ``line_no`` is the
    record's first line and ``record`` its lines joined by line feeds.  Records
    starting within the first ``header_lines`` lines and records that are one
    empty line are left out.  A quote that no later line closes makes the rest
    of its file one broken record; its lines are returned one by one with
    ``closed`` false, so that no task gathers them.
    """
    in_chunk = Window.partitionBy("file_name", "_chunk").orderBy("line_no")
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    # 1 is inside quotes.  A line sets the state, keeps it or swaps it.
    from_outside = _opens(F.col("line"))
    rest = F.regexp_replace("line", f"^{_TO_CLOSING}", "")
    from_inside = F.when(F.col("line").rlike(f"^{_TO_CLOSING}"), _opens(rest)).otherwise(True)
    local = (lines.select("file_name", "line_no", "line")
             .withColumn("_chunk", F.floor((F.col("line_no") - 1) / chunk_lines))
             # A (file, line) seen twice is a copy of one line: keep one.
             .withColumn("_prev", F.lag("line_no").over(in_chunk))
             .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("line_no")))
             .withColumn("_out", from_outside.cast("int")).withColumn("_in", from_inside.cast("int"))
             .withColumn("_swaps", F.sum((F.col("_out") > F.col("_in")).cast("int")).over(upto))
             .withColumn("_set", F.when(F.col("_out") == F.col("_in"),
                                        (F.col("_out") + F.col("_swaps")) % 2))
             .withColumn("_swapped", F.coalesce(F.lag("_swaps").over(in_chunk), F.lit(0)))
             .withColumn("_latest", F.last("_set", ignorenulls=True).over(before)))
    begins = {state: _after(F.lit(state), F.col("_latest"), F.col("_swapped")) for state in (0, 1)}
    chunks = local.groupBy("file_name", "_chunk").agg(
        F.max_by("_set", F.when(F.col("_set").isNotNull(), F.col("line_no"))).alias("_chunk_set"),
        F.max("_swaps").alias("_chunk_swaps"),
        *[F.max(F.when(begins[state] == 0, F.col("line_no"))).alias(f"_start_{state}") for state in (0, 1)])
    in_file = Window.partitionBy("file_name").orderBy("_chunk")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    whole = in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    chunks = (chunks.withColumn("_total", F.sum("_chunk_swaps").over(in_file))
              .withColumn("_file_set", (F.col("_chunk_set") + F.col("_total") - F.col("_chunk_swaps")) % 2)
              .withColumn("_entering", _after(
                  F.lit(0), F.last("_file_set", ignorenulls=True).over(earlier),
                  F.col("_total") - F.col("_chunk_swaps")))
              .withColumn("_start", F.when(F.col("_entering") == 0, F.col("_start_0"))
                          .otherwise(F.col("_start_1")))
              .withColumn("_carried", F.max("_start").over(earlier))
              .withColumn("_ends", _after(F.lit(0), F.last("_file_set", ignorenulls=True).over(whole),
                                          F.last("_total").over(whole)))
              .withColumn("_broken", F.when(F.col("_ends") == 1, F.max("_start").over(whole)))
              .select("file_name", "_chunk", "_entering", "_carried", "_broken"))
    begin = _after(F.col("_entering"), F.col("_latest"), F.col("_swapped"))
    located = (local.join(chunks, ["file_name", "_chunk"], "inner")
               .withColumn("_first", F.coalesce(
                   F.max(F.when(begin == 0, F.col("line_no"))).over(upto), F.col("_carried")))
               .withColumn("closed", ~F.col("_first").eqNullSafe(F.col("_broken"))))
    whole_records = (located.filter("closed").groupBy("file_name", "_first")
                     .agg(F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"))
                     .select("file_name", F.col("_first").alias("line_no"),
                             F.array_join(F.col("_parts.line"), "\n").alias("record"),
                             F.lit(True).alias("closed")))
    broken = located.filter("not closed").filter(F.col("_first") > header_lines).select(
        "file_name", "line_no", F.col("line").alias("record"), "closed")
    return (whole_records.unionByName(broken)
            .withColumn("line_no", F.col("line_no").cast("int"))
            .filter((F.col("line_no") > header_lines) & (F.col("record") != "")))


def split_fields(records: DataFrame, count: int) -> DataFrame:
    """Add ``_f``, the fields of each record as ``count`` strings; NULL if it has not so many.

    The commas between fields are counted first, so the parser, which fails on
    records of very many fields, meets only those with the right number.
    """
    schema = ", ".join([*(f"_{i} string" for i in range(count)), "_malformed string"])
    plain = _without_quoted_fields(F.col("record"))
    commas = F.length(plain) - F.length(F.replace(plain, F.lit(","), F.lit("")))
    fields = F.array(*[F.nullif(F.col(f"_csv._{i}"), F.lit("")) for i in range(count)])
    return (records
            .withColumn("_csv", F.from_csv(F.when(commas == count - 1, F.col("record")), schema, _CSV_OPTIONS))
            .withColumn("_f", F.when(F.col("_csv").isNotNull() & F.col("_csv._malformed").isNull(), fields))
            .drop("_csv"))


def _files(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.filter(F.col("file_name").startswith(prefix))


def parsed_purchase_drops(lines: DataFrame) -> DataFrame:
    """Every record of the ``purchases_*`` files (see :func:`parsed_purchases`)."""
    return parsed_purchases(_files(lines, "purchases_"))


def parsed_purchases(lines: DataFrame) -> DataFrame:
    """Every purchase record of CSV files, typed, with a ``reason`` when invalid.

    A record is valid with exactly 8 fields, an order date that is NULL or
    a real ``yyyy-MM-dd`` date, and a price and quantity that are NULL or
    plain decimals.  Columns: the raw purchase columns, ``file_name``,
    ``line_no``, ``record`` and ``reason`` (NULL for valid records).
    """
    fields = split_fields(assemble_records(lines), len(PURCHASE_COLUMNS))
    date_text, price_text, qty_text = (F.get("_f", 0), F.get("_f", 1), F.get("_f", 2))
    parsed_date = F.try_to_date(date_text, "yyyy-MM-dd")
    reason = (F.when(~F.col("closed"), F.lit("unclosed_quote"))
              .when(F.col("_f").isNull(), F.lit("field_count"))
              .when(date_text.isNotNull()
                    & ~(date_text.rlike(_DATE_TEXT) & parsed_date.isNotNull()),
                    F.lit("bad_date"))
              .when(price_text.isNotNull() & ~price_text.rlike(_DECIMAL_TEXT), F.lit("bad_price"))
              .when(qty_text.isNotNull() & ~qty_text.rlike(_DECIMAL_TEXT),
                    F.lit("bad_quantity")))
    valid = F.col("reason").isNull()
    return (fields.withColumn("reason", reason)
            .select(F.when(valid, parsed_date).alias("order_date"),
                    F.when(valid, price_text.try_cast("decimal(38,2)"))
                    .alias("purchase_price_per_unit"),
                    F.when(valid, qty_text.try_cast("decimal(38,1)")).alias("quantity"),
                    *[F.when(valid, F.get("_f", i)).alias(c)
                      for i, c in enumerate(PURCHASE_COLUMNS) if i >= 3],
                    "file_name", "line_no", "record", "reason"))


def parsed_survey_wave(lines: DataFrame) -> DataFrame:
    """Every record of the ``survey_wave*`` files (see :func:`parsed_survey`)."""
    return parsed_survey(_files(lines, "survey_wave"))


def parsed_survey(lines: DataFrame) -> DataFrame:
    """Every survey record of CSV files with the 23 survey columns as text.

    A record is valid with exactly 23 fields, bound by position; ``reason``
    names the problem of an invalid one.
    """
    fields = split_fields(assemble_records(lines), len(SURVEY_COLUMNS))
    reason = (F.when(~F.col("closed"), F.lit("unclosed_quote"))
              .when(F.col("_f").isNull(), F.lit("field_count")))
    valid = F.col("reason").isNull()
    return (fields.withColumn("reason", reason)
            .select(*[F.when(valid, F.get("_f", i)).alias(c)
                      for i, c in enumerate(SURVEY_COLUMNS)],
                    "file_name", "line_no", "record", "reason"))


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Valid records of a parsed drop: data columns, ``file_name`` and ``line_no``."""
    return parsed.filter(F.col("reason").isNull()).drop("record", "reason")


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Invalid records of a parsed drop: ``file_name, line_no, record, reason``."""
    return (parsed.filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", "record", "reason"))


def parse_purchase_drops(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed purchase rows of the ``purchases_*`` files, and their rejects."""
    parsed = parsed_purchase_drops(lines)
    return valid_rows(parsed), rejected_records(parsed)


def parse_survey_wave(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw survey rows (all text) of the ``survey_wave*`` files, and their rejects."""
    parsed = parsed_survey_wave(lines)
    return valid_rows(parsed), rejected_records(parsed)


def parse_survey_fields(lines: DataFrame, file_name: str | None = "fields.csv") -> DataFrame:
    """The survey field-metadata file as ``(field_name, field_label)``.

    Its first two lines are headers; each later record holds a column name
    and its question text; records of another shape are left out.
    ``file_name=None`` reads every file of ``lines``.
    """
    if file_name is not None:
        lines = lines.filter(F.col("file_name") == file_name)
    records = split_fields(assemble_records(lines, header_lines=2).filter("closed"), 2)
    return records.filter(F.col("_f").isNotNull()).select(
        F.get("_f", 0).alias("field_name"), F.get("_f", 1).alias("field_label"))
