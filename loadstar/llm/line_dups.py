"""Remove lines that many documents share, such as menus, notices and signatures.

Each line becomes a 128-bit hash with the document and position it stands at. These rows
are partitioned by ranges of hash and document and sorted, so that a task streams over
the occurrences of one line after the other and holds a few at most. A very frequent line
spreads over several ranges; the ranges then add up what each of them saw of it. What
comes back for a document is a bitmap of the lines it keeps, never text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from loadstar.llm.groups import stored
from loadstar.llm.words import SPACES, bound_batches, slices

_BLANK = bytes(SPACES.tolist())
_PLACE = "doc_id long, mark long, line int"
Row = tuple[int, ...]


def _texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and ``mark``, which tells rows with the same id apart by their text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("mark"))


def line_places(docs: DataFrame, min_chars: int) -> DataFrame:
    """``high, low`` (the hash of a line's key) and the ``doc_id, mark, line`` where it stands."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch["text"]):
                hashes, rows, lines = [], [], []
                for row, text in enumerate(part.cast(pa.large_binary()).to_pylist(), first):
                    for line, key in enumerate(text.lower().split(b"\n")):
                        key = key.strip(_BLANK)
                        if len(key) >= min_chars and len(key.decode()) >= min_chars:
                            hashes.append(xxhash.xxh3_128_digest(key))
                            rows.append(row)
                            lines.append(line)
                halves = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
                rows = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(halves[:, 0].copy()), pa.array(halves[:, 1].copy()), batch["doc_id"].take(rows),
                     batch["mark"].take(rows), pa.array(lines, pa.int32())], ["high", "low", "doc_id", "mark", "line"])

    return _texts(docs).mapInArrow(split, f"high long, low long, {_PLACE}")


def decide(rows: Iterator[Row], min_docs: int, keep_first: bool) -> Iterator[Row]:
    """Go over one sorted range of ``high, low, doc_id, mark, line`` and say which lines go.

    Yields such rows with two more values. Lines that certainly go have ``True, None``. The
    range's first and last line may go on in the neighbouring ranges: their open places
    have ``False, None``, and one row with their first place has ``False`` and the number
    of documents seen here.
    """
    open_run: tuple[Row, int, list[Row]] | None = None
    for number, (_, run) in enumerate(groupby(rows, itemgetter(0, 1))):
        begin, last, docs, held = None, None, 0, []
        for row in run:
            begin = begin or row
            docs += row[2:4] != last
            last = row[2:4]
            if number == 0:
                yield *row, False, None
                continue
            held.append(row)
            if docs >= min_docs:
                for gone in held:
                    if gone != begin or not keep_first:
                        yield *gone, True, None
                held = []
        if number == 0:
            yield *begin, False, docs
        else:
            open_run = begin, docs, held
    if open_run:
        begin, docs, held = open_run
        for row in held:
            yield *row, False, None
        yield *begin, False, docs


def dropped_lines(docs: DataFrame, min_docs: int, min_chars: int, keep_first: bool) -> DataFrame:
    """``doc_id, mark, line`` of each line to drop."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = decide(rows, min_docs, keep_first)
        while part := list(islice(found, 50_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)

    names = ["high", "low", "doc_id", "mark", "line", "goes", "docs"]
    types = [pa.int64()] * 4 + [pa.int32(), pa.bool_(), pa.int64()]
    places = stored(line_places(docs, min_chars), "line-places")
    ordered = (places.repartitionByRange("high", "low", "doc_id", "mark")
               .sortWithinPartitions("high", "low", "doc_id", "mark", "line"))
    found = stored(ordered.mapInArrow(stream, f"high long, low long, {_PLACE}, goes boolean, docs long"), "lines")
    # Two rows for each range at most.
    shared = (found.where("docs IS NOT NULL").groupBy("high", "low")
              .agg(F.sum("docs").alias("n"), F.min(F.struct("doc_id", "mark", "line")).alias("begin"))
              .where(F.col("n") >= min_docs).drop("n"))
    across = found.where("NOT goes AND docs IS NULL").join(F.broadcast(shared), ["high", "low"])
    if keep_first:
        across = across.where(~F.struct("doc_id", "mark", "line").eqNullSafe(F.col("begin")))
    place = ["doc_id", "mark", "line"]
    return found.where("goes").select(*place).unionByName(across.select(*place))


@F.arrow_udf(BinaryType())
def _bitmap(lines: pa.Array) -> pa.Array:
    """Compressed bits, one for each line: 1 if it stays. Lines beyond the end stay."""
    maps = []
    for dropped in lines:
        dropped = dropped.values.to_numpy()
        keep = np.ones((int(dropped.max()) // 8 + 1) * 8, np.uint8)
        keep[dropped] = 0
        maps.append(zlib.compress(np.packbits(keep), 1))
    return pa.array(maps, pa.binary())


def keep_bitmaps(docs: DataFrame, min_docs: int = 2, min_chars: int = 1, keep_first: bool = True) -> DataFrame:
    """``doc_id, mark, bitmap`` of each document that loses lines.

    Lines are equal if they are so without outer white space and with A-Z in lower case;
    keys of fewer than ``min_chars`` code points always stay. A line goes if ``min_docs``
    documents or more hold it. With ``keep_first``, its first occurrence by ``doc_id`` and
    position stays. Rows equal in ``doc_id`` and text are one document; null counts as
    empty text, and a null ``doc_id`` as an id before all others.
    """
    bound_batches(docs.sparkSession)
    lines = dropped_lines(docs, min_docs, min_chars, keep_first)
    return (lines.groupBy("doc_id", "mark").agg(F.collect_set("line").alias("lines"))
            .select("doc_id", "mark", _bitmap("lines").alias("bitmap")))


def without_repeated_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 1,
                           keep_first: bool = True) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped``: each row's text without the lines that go.

    The rules are those of :func:`keep_bitmaps`. ``n_lines`` counts the lines before;
    empty text is one line. A table without rows gives none, and other columns are ignored.
    """
    bitmaps = keep_bitmaps(docs, min_docs, min_chars, keep_first).alias("b")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in slices(batch["text"]):
                texts, n_lines, n_dropped = [], [], []
                for text, bits in zip(part.to_pylist(), batch["bitmap"].slice(first, len(part)).to_pylist()):
                    lines = text.split("\n")
                    n_lines.append(len(lines))
                    if bits:
                        keep = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8))[:len(lines)].tolist()
                        lines = [x for x, stays in zip(lines, keep) if stays] + lines[len(keep):]
                        text = "\n".join(lines)
                    texts.append(text)
                    n_dropped.append(n_lines[-1] - len(lines))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(part)), pa.array(texts, pa.string()),
                     pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
                    ["doc_id", "text", "n_lines", "n_dropped"])

    texts = _texts(docs).alias("t")
    same = F.col("t.doc_id").eqNullSafe(F.col("b.doc_id")) & (F.col("t.mark") == F.col("b.mark"))
    return texts.join(bitmaps, same, "left").select("t.doc_id", "t.text", "b.bitmap") \
        .mapInArrow(cut, "doc_id long, text string, n_lines long, n_dropped long")


def shared_lines_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table without lines that ten documents share, as digests of what is left."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return without_repeated_lines(docs, min_docs=10, keep_first=False) \
        .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
