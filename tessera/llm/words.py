"""Words of a batch of texts as flat arrays, so that work on them is one array pass per batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Words are runs of anything but ASCII space and the control characters from tab to carriage return.
# Texts are handled in blocks of about so many bytes, so memory stays flat for any batch.
BLOCK_BYTES = 8 << 20


def in_small_batches(docs: DataFrame) -> DataFrame:
    """Let the session hand rows to Python by the thousand: documents are long, and memory is bounded by batches."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    return docs


def text_blocks(batches: Iterator[pa.RecordBatch], text_column: str = "row_text") -> Iterator[pa.RecordBatch]:
    """Cut record batches into blocks of about ``BLOCK_BYTES`` of text; one text is never cut."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the number of the text that each belongs to."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = pc.list_flatten(lists)
    owners = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    real = pc.greater(pc.binary_length(words), 0)
    return words.filter(real), owners[real.to_numpy(zero_copy_only=False)]


def separated_by(kept: str) -> bytes:
    """Byte table that turns every ASCII character outside ``kept`` into a space, and A-Z into lower case."""
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for c in kept.encode():
        table[c] = c
    return bytes(table).translate(bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))))


def split_terms(texts: pa.Array, table: bytes) -> tuple[pa.Array, np.ndarray]:
    """``split_words`` after one pass over the bytes of the texts with a table from ``separated_by``."""
    texts = pc.fill_null(texts, "").cast(pa.string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return pa.array([], pa.string()), np.zeros(0, np.int64)
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    found = bytes(memoryview(data)[ends[0]:ends[-1]]).translate(table)
    return split_words(pa.StringArray.from_buffers(len(texts), pa.py_buffer((ends - ends[0]).tobytes()), pa.py_buffer(found)))
