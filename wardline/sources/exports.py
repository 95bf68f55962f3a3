"""Reading CSV exports as they are delivered: one large file per table, with free text.

Quoted text may hold line breaks, so a plain line split can cut a record in two, and Spark's
own multi-line mode reads each file in one task. Here files are split all the same. Whether a
part of a file starts inside quoted text follows from the number of quotes before it, which
a first pass counts. A second pass puts lines together to records. Only a record that crosses
from one part into the next has to be joined, at most one per part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Null is nothing between two commas and empty text is "". A backslash is a plain character.
PARSE_OPTIONS = {"escape": '"', "multiLine": "true", "nullValue": "\x00", "emptyValue": ""}

_PIECES = "file string, part long, number long, text string, opens boolean, closes boolean"


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records of each part, and what is cut off at its ends.

    Lines come in order with ``inside``: does their part start within quoted text?
    """
    place, quoted, number, held = None, False, 0, []

    def piece(opens: bool, closes: bool):
        return (*place, number, "\n".join(held), opens, closes)

    for batch in batches:
        rows = []
        lines = batch.column(0).to_pylist()
        odd = np.asarray(pc.count_substring(batch.column(0), '"')) % 2 == 1
        files, parts, inside = (batch.column(i) for i in (1, 2, 3))
        parts = parts.to_numpy()
        files = files.dictionary_encode()
        codes = files.indices.to_numpy()
        changed = np.append(True, (parts[1:] != parts[:-1]) | (codes[1:] != codes[:-1])) if len(lines) else []
        for i, line in enumerate(lines):
            if changed[i] and place != (here := (files.dictionary[codes[i]].as_py(), int(parts[i]))):
                if held:
                    rows.append(piece(opens, False))
                place, quoted, number, held = here, inside[i].as_py(), 0, []
                opens = not quoted
            held.append(line)
            quoted ^= bool(odd[i])
            if not quoted:
                rows.append(piece(opens, True))
                number, held, opens = number + 1, [], True
        columns = list(zip(*rows)) or [[]] * 6
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.bool_()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds)], ["file", "part", "number", "text", "opens", "closes"]
        )
    if held:
        rows = [piece(opens, False)]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("file", "part", "number", "text", "opens", "closes"), row)) for row in rows],
            pa.schema([("file", pa.string()), ("part", pa.int64()), ("number", pa.int64()), ("text", pa.string()),
                       ("opens", pa.bool_()), ("closes", pa.bool_())]),
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, part, number, text): every record of the CSV files at ``path``, in raw form."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part")
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    counted = lines.groupBy("file", "part").agg(F.sum(quotes).alias("quotes"))
    before = F.sum("quotes").over(Window.partitionBy("file").orderBy("part")) - F.col("quotes")
    # One row per part of a file; its size follows the number of tasks, not of rows.
    starts = F.broadcast(counted.select("file", "part", (before % 2 == 1).alias("inside")))
    pieces = lines.join(starts, ["file", "part"]).select("value", "file", "part", "inside").mapInArrow(_pieces, _PIECES)

    cut = pieces.where(~(F.col("opens") & F.col("closes")))
    order = Window.partitionBy("file").orderBy("part", "number")
    cut = cut.withColumn("record", F.sum(F.col("opens").cast("int")).over(order))
    joined = cut.groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("part", "number", "text"))).alias("p"))
    joined = joined.select("file", F.col("p")[0]["part"].alias("part"), F.col("p")[0]["number"].alias("number"),
                           F.array_join("p.text", "\n").alias("text"))
    return pieces.where("opens and closes").select("file", "part", "number", "text").unionByName(joined)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export with a header row, all columns as text under their header names.

    Null and empty text stay apart, spaces and line breaks are kept. ``path`` is a file or a
    folder of files with the same header. Blank lines are skipped.
    """
    names = spark.read.csv(path, header=True, escape='"', multiLine=True, inferSchema=False).columns
    is_header = (F.col("part") == 0) & (F.col("number") == 0)
    # A line may end in a carriage return, which is no part of the last value.
    text = F.regexp_replace("text", r"\r\z", "")
    records = read_records(spark, path).where(~is_header).select(text.alias("text")).where("text <> ''")
    schema = ", ".join(f"`_{i}` string" for i in range(len(names)))
    parsed = records.select(F.from_csv("text", schema, PARSE_OPTIONS).alias("r"))
    return parsed.select(*[F.col(f"r._{i}").alias(name) for i, name in enumerate(names)])
