"""Parse raw lines of ';'-separated export files into the event log.

Input is one row per physical line (``file_name``, ``line_no``, ``line``).
Line 1 of every file is the header (a byte-order mark may precede it) and
gives no record; a mark on any other line belongs to its first field. Fields split on ';' outside '"' quotes, and inside quotes
'""' stands for one '"'. An unquoted empty field is NULL, a quoted empty one
is ''; quoted text keeps its spaces and unquoted text is kept as it is.
Timestamps are ``YYYY-MM-DD HH:MM:SS`` with an optional fraction, no zone.

A line with other than eight fields, or with a non-empty timestamp field
that is not a valid time, is set aside with its file, line number and reason.
Good lines are numbered from 1 in order of file name, then line number.

Parsing (`check_lines`) and numbering (`number_lines`) are separate steps, so that a
job can write the parsed lines once and take both good and bad ones from there.

All parsing is done with Spark's own string and regex expressions. The
numbering avoids one global window: lines are grouped in blocks of
``block_lines`` line numbers per file, good lines are counted per block (a
small table), the running offsets of the blocks come from that table, and
each line's id is its block offset plus its rank inside the block. Lines
are shuffled once, on the block key, for both the offset join and the rank.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outagekit.sources.tables import EVENT_LOG_COLUMNS

FIELD_SEPARATOR = ";"
# One field: a quoted run (quotes doubled inside) or any text up to the next ';'.
# The quoted run is written as an unrolled loop with possessive quantifiers so
# that a field several kilobytes long does not recurse once per character.
# Lines are matched with a ';' put before them, so that every match takes a
# character and an empty first field counts like any other. Text after a closing
# quote stays part of the field.
_FIELD_PATTERN = r';("[^"]*+(?:""[^"]*+)*+"[^;]*+|[^;]*+)'
_QUOTED_PATTERN = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*)$'
_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
FIELDS = ["at", "at_external", "type", "object", "category", "event", "user_name", "description"]
SHORT_FIELDS = ["at", "type", "object", "event", "description"]
TIME_FIELDS = ("at", "at_external")


@dataclass
class ParsedLines:
    events: DataFrame
    rejected: DataFrame


def split_fields(line: Column) -> Column:
    """The raw fields of a line, quotes still on, as an array of strings."""
    return F.regexp_extract_all(F.concat(F.lit(FIELD_SEPARATOR), line), F.lit(_FIELD_PATTERN), 1)


def field_value(raw: Column) -> Column:
    """A raw field as a value: quoted fields lose their quotes and undouble
    inner quotes; an unquoted empty field is NULL."""
    quoted = raw.startswith('"') & raw.rlike(_QUOTED_PATTERN)
    inner = F.regexp_replace(F.regexp_extract(raw, _QUOTED_PATTERN, 1), '""', '"')
    return F.when(quoted, F.concat(inner, F.regexp_extract(raw, _QUOTED_PATTERN, 2))).when(raw == "", F.lit(None)).otherwise(raw)


def parse_timestamp(text: Column) -> Column:
    """A wall-clock time, or NULL when the text is not a valid one."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def check_lines(records: DataFrame) -> DataFrame:
    """Split and type record lines (``file_name``, ``line_no``, ``line``).

    Returns file_name, line_no, the eight fields and ``reason``: why the line is bad, or NULL. Lines have eight
    fields, or the five of `SHORT_FIELDS` where the column ``layout`` says 5; the fields they lack are NULL.
    """
    layout = F.col("layout") if "layout" in records.columns else F.lit(len(FIELDS))
    # The split array comes out of a one-element explode so that it is a plain
    # column: the validity filter below is pushed under the projections, and
    # without this it would inline and rerun the split regex for every field
    # reference in the filter instead of once per line.
    split = records.select("file_name", "line_no", layout.alias("_layout"), F.explode(F.array(split_fields(F.col("line")))).alias("_raw"))

    def raw(name: str) -> Column:
        short = F.get(F.col("_raw"), SHORT_FIELDS.index(name)) if name in SHORT_FIELDS else F.lit(None)
        return F.when(F.col("_layout") == len(SHORT_FIELDS), short).otherwise(F.get(F.col("_raw"), FIELDS.index(name)))

    values = split.select("file_name", "line_no", "_layout", F.size("_raw").alias("_n"), *[field_value(raw(c)).alias(f"_{c}") for c in FIELDS])
    typed = values.withColumns({c: parse_timestamp(F.col(f"_{c}")) if c in TIME_FIELDS else F.col(f"_{c}") for c in FIELDS})
    bad_time = F.lit(False)
    for c in TIME_FIELDS:
        bad_time = bad_time | (F.col(f"_{c}").isNotNull() & (F.col(f"_{c}") != "") & F.col(c).isNull())
    wrong_length = F.concat(F.lit("expected "), F.col("_layout").cast("string"), F.lit(" fields, found "), F.col("_n").cast("string"))
    reason = F.when(F.col("_n") != F.col("_layout"), wrong_length).when(bad_time, F.lit("unreadable timestamp"))
    return typed.select("file_name", "line_no", *FIELDS, reason.alias("reason"))


def parse_lines(lines: DataFrame, block_lines: int = 1_000_000) -> ParsedLines:
    """Split, type and number the record lines of ``lines``."""
    return number_lines(check_lines(lines.where(F.col("line_no") > 1)), block_lines)


def number_lines(checked: DataFrame, block_lines: int = 1_000_000) -> ParsedLines:
    """Number the good lines of `check_lines` and set the bad ones apart."""
    rejected = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    good = checked.where(F.col("reason").isNull()).withColumn("_block", F.floor(F.col("line_no") / block_lines))

    counts = good.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_count"))
    running = Window.orderBy("file_name", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file_name", "_block", F.coalesce(F.sum("_count").over(running), F.lit(0)).alias("_offset"))
    # A plain join on the block key: the ranking window below partitions on
    # the same key, so the lines are shuffled once for both, and the offsets
    # table (one row per block) needs no size check of its own.
    numbered = good.join(offsets, ["file_name", "_block"])
    rank = F.row_number().over(Window.partitionBy("file_name", "_block").orderBy("line_no"))
    events = numbered.select(
        (F.col("_offset") + rank).cast("long").alias("id"),
        *[F.col(c) for c in EVENT_LOG_COLUMNS if c != "id"],
    )
    return ParsedLines(events, rejected)
