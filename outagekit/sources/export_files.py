"""Read a folder of ';'-separated CSV export files as records in file order.

Files are read as text and split among tasks wherever their size asks for it, although a quoted field can hold line
breaks, so that a split may begin inside a field. Whether a line begins inside quotes depends on all lines before it,
but each line only does one of four things to that state: keep it, flip it, or set it to outside or inside. These steps
combine in any grouping. The state is therefore first worked out within every split, for both states that the split may
begin in, and then from split to split over a table of one row each.

The same tables number the records: a record begins at a line that begins outside quotes. Lines of a record that spans
several are joined again by their line breaks; all other lines are records as they stand.

A record ends at LF or CR LF. A byte-order mark is no data. The first line of a file is its header and tells its layout
by the number of its fields: eight, or the five of the short layout. A missing or unreadable folder or file, text that is
not UTF-8 and a header of another length stop the run. An empty file gives no records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outagekit.sinks.output import join_path, write_table
from outagekit.sources.export_lines import FIELDS, SHORT_FIELDS, split_fields

# Inside quotes, '""' stands for one '"'. As for single lines, quotes only count at the start of a field.
_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_WHOLE_FIELDS = rf'(?:(?:"{_QUOTED}"[^;]*+|[^";][^;]*+|);)*+'
_OPENS = rf'\A{_WHOLE_FIELDS}"{_QUOTED}\z'
_STAYS_OPEN = rf'\A{_QUOTED}(?:\z|"[^;]*+;{_WHOLE_FIELDS}"{_QUOTED}\z)'


def _with_state(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Adds whether each row begins inside quotes: ``after_outside`` if its group begins outside, ``after_inside`` if
    inside. ``from_outside`` and ``from_inside`` tell whether a row that begins so ends inside."""
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    sets = F.col("from_outside") == F.col("from_inside")
    flips = (~sets & F.col("from_outside")).cast("long")
    df = df.withColumn("_flips", F.coalesce(F.sum(flips).over(before), F.lit(0)))  # among the rows before
    last_set = F.last(F.when(sets, F.col("_flips") + F.col("from_outside").cast("long")), ignorenulls=True).over(before)

    def inside(start: int) -> Column:
        return (F.col("_flips") + F.coalesce("_last_set", F.lit(start))) % 2 == 1

    return df.withColumn("_last_set", last_set).withColumns({"after_outside": inside(0), "after_inside": inside(1)}).drop("_flips", "_last_set")


def _then(state: Column) -> Column:
    """The state after a row that begins in ``state``."""
    return F.when(state, F.col("from_inside")).otherwise(F.col("from_outside"))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the files: file_name, split, place (increasing within a split) and text without its LF."""
    reader = spark.read.option("lineSep", "\n").option("ignoreCorruptFiles", False).option("ignoreMissingFiles", False)
    text = F.when(F.is_valid_utf8("value"), F.col("value")).otherwise(F.raise_error(F.concat(F.lit("not UTF-8: "), F.col("_metadata.file_path"))))
    return reader.text(folder).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"), text.alias("text")
    )


def read_export_files(spark: SparkSession, folder: str, work_dir: str) -> DataFrame:
    """The records of all files in ``folder`` but their headers: file_name, line_no (the record's number in its file,
    the header being 1), line (its text) and layout (the number of its file's fields).

    The lines are written once, to ``work_dir``, with what is known within their split.
    """
    quoted = F.col("text").contains('"')
    lines = read_lines(spark, folder).withColumns({"from_outside": quoted & F.col("text").rlike(_OPENS), "from_inside": ~quoted | F.col("text").rlike(_STAYS_OPEN)})
    lines = _with_state(lines, ["file_name", "split"], "place")
    upto = Window.partitionBy("file_name", "split").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumns({f"begun_{s}": F.count(F.when(~F.col(f"after_{s}"), 1)).over(upto) for s in ("outside", "inside")})
    is_header = (F.col("split") == 0) & (F.count(F.lit(1)).over(upto) == 1)
    lines = write_table(lines.withColumn("header_fields", F.when(is_header, F.size(split_fields(F.col("text"))))), join_path(work_dir, "lines"))

    last = F.max_by(F.struct(_then(F.col("after_outside")).alias("from_outside"), _then(F.col("after_inside")).alias("from_inside"), "begun_outside", "begun_inside"), "place")
    splits = lines.groupBy("file_name", "split").agg(last.alias("x"), F.max("header_fields").alias("layout")).select("file_name", "split", "x.*", "layout")
    splits = _with_state(splits, ["file_name"], "split")
    before = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    begun = F.when(F.col("after_outside"), F.col("begun_inside")).otherwise(F.col("begun_outside"))
    splits = splits.select(
        "file_name", "split", F.col("after_outside").alias("split_inside"), F.coalesce(F.sum(begun).over(before), F.lit(0)).alias("records_before"), F.max("layout").over(Window.partitionBy("file_name")).alias("layout")
    )
    splits = write_table(splits, join_path(work_dir, "splits"))
    if wrong := splits.where(~F.col("layout").isin(len(FIELDS), len(SHORT_FIELDS))).select("file_name", "layout").distinct().limit(5).collect():
        raise ValueError("headers must have 8 or 5 fields: " + ", ".join(f"{r.file_name} has {r.layout}" for r in wrong))

    lines = lines.join(splits, ["file_name", "split"])
    inside = F.when(F.col("split_inside"), F.col("after_inside")).otherwise(F.col("after_outside"))
    number = F.col("records_before") + F.when(F.col("split_inside"), F.col("begun_inside")).otherwise(F.col("begun_outside"))
    lines = lines.select("file_name", "layout", "split", "place", "text", number.alias("line_no"), inside.alias("inside"), _then(inside).alias("goes_on"))
    alone = ~F.col("inside") & ~F.col("goes_on")
    parts = F.array_sort(F.collect_list(F.struct("split", "place", "text")))
    joined = lines.where(~alone).groupBy("file_name", "layout", "line_no").agg(F.array_join(parts["text"], "\n").alias("text"))
    records = lines.where(alone).select(joined.columns).unionByName(joined).where(F.col("line_no") > 1)
    return records.select("file_name", F.col("line_no").cast("long").alias("line_no"), F.regexp_replace("text", r"\r\z", "").alias("line"), "layout")
