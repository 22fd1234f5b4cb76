"""Applying a function to every whole text of a table, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from phrasescope.session import checkpoint_root, fresh_table_path, write_table

#: Upper-case ASCII letters become lower case; ASCII characters other than letters and digits become blanks.
PLAIN_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

#: Texts unpacked at a time, and rows from which results are passed on before those texts are done.
INPUT_ROWS = 256
OUTPUT_ROWS = 4096
#: Bytes of text handed to a function of whole texts at a time; a longer text goes alone.
BLOCK_BYTES = 4 << 20


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.translate(PLAIN_WORDS).split()


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_bytes(column: str) -> Column:
    """A text column as UTF-8 bytes; null counts as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def map_rows(
    rows: DataFrame, start: Callable[[], Callable[..., Iterable[tuple]]], schema: str
) -> DataFrame:
    """Apply a function to every row, passing its columns as plain values.

    ``start`` runs once in each task and returns the function, which yields any
    number of output rows for an input row. Rows are unpacked and passed on a few at
    a time, so a task holds one input batch and the results of few texts.
    """
    struct = _parse_datatype_string(schema)
    assert isinstance(struct, StructType)
    out_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for batch in batches:
            for begin in range(0, batch.num_rows, INPUT_ROWS):
                part = batch.slice(begin, INPUT_ROWS)
                held: list[tuple] = []
                for row in zip(*(column.to_pylist() for column in part.columns), strict=True):
                    held.extend(apply(*row))
                    if len(held) >= OUTPUT_ROWS:
                        yield _batch(held, out_schema)
                        held = []
                if held:
                    yield _batch(held, out_schema)

    return rows.mapInArrow(run, schema)


def map_texts(
    docs: DataFrame,
    start: Callable[[], Callable[[list[str | None]], list[tuple]]],
    results: str,
    carried: list[str],
    text_col: str = "text",
) -> DataFrame:
    """The columns ``carried`` of every row, and what a function finds in its text as struct ``found``.

    ``start`` runs once in each task and returns the function, which takes a block of
    texts and gives one tuple for each. Only texts become Python values: the carried
    columns pass through as they are, and ``text_col`` may be one of them without
    being sent twice.
    """
    text_at = carried.index(text_col) if text_col in carried else len(carried)
    rows = docs.select(*carried, *([] if text_col in carried else [F.col(text_col).cast("string")]))
    found = _parse_datatype_string(results)
    assert isinstance(found, StructType)
    schema = StructType([*rows.schema.fields[: len(carried)], StructField("found", found)])
    out_schema, found_type = to_arrow_schema(schema), to_arrow_type(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for batch in batches:
            for begin, end in _blocks(pc.binary_length(batch.column(text_at)).to_pylist()):
                part = batch.slice(begin, end - begin)
                values = zip(*apply(part.column(text_at).to_pylist()), strict=True)
                fields = [pa.array(value, field.type) for value, field in zip(values, found_type, strict=True)]
                columns = [*part.columns[: len(carried)], pa.StructArray.from_arrays(fields, fields=list(found_type))]
                yield pa.RecordBatch.from_arrays(columns, schema=out_schema)

    return rows.mapInArrow(run, schema)


def _blocks(sizes: list[int | None]) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring rows with at most BLOCK_BYTES of text, or of one row."""
    begin = total = 0
    for at, size in enumerate(sizes):
        if at > begin and total + (size or 0) > BLOCK_BYTES:
            yield begin, at
            begin, total = at, 0
        total += size or 0
    if begin < len(sizes):
        yield begin, len(sizes)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(columns, schema, strict=True)], schema=schema
    )


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Like :func:`saved`, for large results: a compressed Parquet table in the shared folder."""
    return write_table(rows, fresh_table_path(rows.sparkSession, name))


def saved(rows: DataFrame) -> DataFrame:
    """Keep ``rows`` in the shared checkpoint folder, so that no later step computes them again."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint(eager=True)


def small(rows: DataFrame, most: int) -> DataFrame:
    """Stored ``rows``, marked to be sent to every task if there are at most ``most`` of them."""
    return F.broadcast(rows) if rows.count() <= most else rows
