"""Web archives of Zstandard frames: one frame for each WARC record, with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary, so it can be read on its own.
Archives are values of a binary column. They can be stored in any table, and files on any
storage that Spark reads come in through ``spark.read.format("binaryFile")``.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import in_small_batches

# The skippable frame that carries a dictionary in .warc.zst files.
DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
CAPTURED = "2020-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_COLUMNS = {"archive": "string", "record_id": "string", "record_type": "string", "target_uri": "string",
                  "refers_to": "string", "payload_digest": "string", "payload_bytes": "bigint", "payload": "binary",
                  "problem": "string"}


def sha1_base32(hex_digest: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(hex_digest)).decode()


def warc_record(record_id: str, uri: str | None, payload: bytes, digest: str, original: str | None) -> bytes:
    """One record; ``original`` makes it a revisit, which has the HTTP headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original else http + payload
    fields = {
        "WARC-Type": "revisit" if original else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": CAPTURED,
        "WARC-Target-URI": " ".join((uri or "").split()), "WARC-Payload-Digest": sha1_base32(digest),
        "WARC-Profile": REVISIT_PROFILE if original else "", "WARC-Refers-To": f"<{original}>" if original else "",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def archive_bytes(records: list[bytes], dictionary_kb: int) -> bytes:
    """An archive of the records, with a dictionary trained on them if there are enough."""
    samples = [r[:16 << 10] for r in records[::max(1, len(records) // 256)]]
    try:
        trained = zstandard.train_dictionary(dictionary_kb << 10, samples, k=200, d=8).as_bytes()
    except zstandard.ZstdError:  # too few or too small records to learn from
        trained = b""
    head = struct.pack("<II", DICTIONARY_FRAME, len(trained)) + trained
    shared = {"dict_data": zstandard.ZstdCompressionDict(trained)} if trained else {}
    compressor = zstandard.ZstdCompressor(level=3, write_checksum=True, **shared)
    return head + b"".join(map(compressor.compress, records))


def frames(archive: bytes) -> Iterator[bytes]:
    """The content of each frame, decoded with the dictionary in the leading skippable frame."""
    data, at, decompressor = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at) if len(data) - at >= 8 else (0, 0)
        if magic in SKIPPABLE_FRAMES:
            if at == 0 and magic == DICTIONARY_FRAME and size:
                content = bytes(data[8:8 + size])
                if content[:4] == zstandard.FRAME_HEADER:  # the dictionary may be compressed itself
                    content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            piece = data[at:at + (64 << 10)]
            if not piece:
                raise ValueError("the last frame is cut off")
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """Fields of a record; ``problem`` says what is wrong with it, if anything."""
    out = dict.fromkeys(list(RECORD_COLUMNS)[1:])
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    out |= {"record_id": fields.get("warc-record-id", "").strip("<>") or None, "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None}
    missing = [name for name in ("warc-type", "warc-record-id", "warc-date", "content-length") if not fields.get(name)]
    if not gap or not version.startswith("WARC/1.") or missing:
        return out | {"problem": "bad header" + f": no {', '.join(missing)}" * bool(missing)}
    length = fields["content-length"]
    if not length.isdecimal() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        return out | {"problem": f"{len(rest) - 4} bytes instead of {length}"}
    http, gap, payload = rest[:-4].partition(b"\r\n\r\n")
    sizes = [line.partition(b":")[2].strip() for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    algorithm, _, stated = fields.get("warc-payload-digest", "").partition(":")
    digest = base64.b32decode(stated).hex() if algorithm == "sha1" and len(stated) == 32 else None
    if out["record_type"] == "revisit":
        return out | {"payload_digest": digest, "payload_bytes": int(sizes[0]) if sizes and sizes[0].isdigit() else None}
    out |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}
    if sizes and sizes[0] != str(len(payload)).encode():
        out["problem"] = f"the payload has {len(payload)} bytes instead of {sizes[0].decode('latin-1')}"
    elif digest and digest != out["payload_digest"]:
        out["problem"] = "the payload has another digest"
    return out


def payload_records(pages: DataFrame, min_revisit_bytes: int = 1000, id_column: str = "page_id",
                    url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """(record_id, uri, payload, digest, original): what to archive for each page.

    Of equal payloads of at least ``min_revisit_bytes`` bytes, the page with the largest id keeps
    its payload and is the ``original`` of the others. Pages that share id and payload
    are all kept whole, as are pages without an id. A NULL payload is empty.
    """
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    keyed = pages.select(F.col(id_column).alias("page"), F.col(url_column).alias("uri"), payload.alias("payload"),
                         F.sha1(payload).alias("digest"))
    repeated = (keyed.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
                .agg(F.max("page").alias("latest"), F.count("*").alias("pages")).where("pages > 1").drop("pages"))

    def urn(page: str) -> F.Column:
        return F.concat(F.lit("urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")))

    return (keyed.join(repeated, "digest", "left")
            .select(urn("page").alias("record_id"), "uri", "payload", "digest",
                    F.when(F.col("page") != F.col("latest"), urn("latest")).alias("original")))


def write_archives(records: DataFrame, archive_mb: int = 8, dictionary_kb: int = 32) -> DataFrame:
    """(path, content): archives of about ``archive_mb`` MB of records, as they come in each partition.

    ``records`` is as from ``payload_records``. Store the result before use: archive names are new
    in each run. A task holds one archive at a time; a larger record has one of its own.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def archive() -> pa.RecordBatch:
            content = archive_bytes(held, dictionary_kb)
            return pa.RecordBatch.from_arrays(
                [pa.array([f"{hashlib.sha1(content).hexdigest()}.warc.zst"]), pa.array([content], pa.binary())], ["path", "content"])

        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                record_id, uri, payload, digest, original = (value.as_py() for value in row)
                held.append(warc_record(record_id, uri, payload, digest, original))
                size += len(held[-1])
                if size >= archive_mb << 20:
                    yield archive()
                    held, size = [], 0
        if held:
            yield archive()

    return in_small_batches(records).select("record_id", "uri", "payload", "digest", "original").mapInArrow(build, "path string, content binary")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of archives given as (path, content), with the columns of ``RECORD_COLUMNS``.

    Headers, lengths and payload digests are checked; a record that fails comes with its
    ``problem``, and an archive that cannot be decoded further ends with a row that only has one.
    Revisits have no payload; their size and digest are those of the original's. Without
    ``payloads`` that column is NULL. NULL or empty archives have no records.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(name, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[kind])
                            for name, kind in RECORD_COLUMNS.items()])

        def parsed(content: bytes) -> Iterator[dict]:
            try:
                yield from map(parse_record, frames(content))
            except (ValueError, zstandard.ZstdError, struct.error) as error:
                yield {"problem": f"unreadable archive: {error}"}

        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                rows, size = [], 0
                for record in parsed(content.as_py() or b""):
                    size += len(record.get("payload") or b"")
                    rows.append(record | {"archive": path.as_py()} | ({} if payloads else {"payload": None}))
                    if len(rows) >= 1000 or size >= 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = ", ".join(f"{name} {kind}" for name, kind in RECORD_COLUMNS.items())
    return archives.select("path", "content").mapInArrow(read, kinds)
