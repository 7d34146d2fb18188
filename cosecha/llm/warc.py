"""WARC archives: written by Spark, read by a Python data source with predicate pushdown.

Equal payloads are stored once: other records become revisits that refer to it. Every record
is a gzip member of its own that states its length (the format's ``sl`` field). The reader
plans a partition per file, unpacks each record's header first, and seeks past the rest of
records that the query's filters reject or whose payload it doesn't need. It also reads plain
archives, and members without a length, which it has to unpack whole.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull

from cosecha.session import materialize, ship_package

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, "
          "payload_length long, refers_to string, content_length long, payload binary")
# The header field behind each column that filters can be pushed to.
FIELDS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
          "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
GZIP = b"\x1f\x8b"
# A gzip member without content, which Spark's text writer puts behind each record.
EMPTY_MEMBER = GZIP + b"\x08\0\0\0\0\0\0\xff\x03\0" + bytes(8)


def gzip_member(record: bytes) -> bytes:
    """``record`` as a gzip member whose header holds its packed and unpacked lengths."""
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    packed = packer.compress(record) + packer.flush()
    lengths = struct.pack("<II", 24 + len(packed) + 8, len(record))
    return (GZIP + b"\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0" + lengths + packed
            + struct.pack("<II", zlib.crc32(record), len(record)))


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32: 160 bits are eight groups of four 5-bit digits."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(data), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _field(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def write_warc(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0) -> None:
    """Write a record per row of ``pages`` (``page_id, url, html``) as WARC files in ``path``.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one with the
    largest ``page_id`` is a response; the others are revisits without a payload. A null
    html is an empty payload. A null url gives no target URI, and white space in it is
    percent-encoded. ``date`` is the capture time of all records (``yyyy-mm-ddThh:mm:ssZ``).
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).alias("size"),
                        sha1_base32(payload.cast("binary")).alias("digest"))
    shared = (rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    rows = rows.join(shared, "digest", "left").withColumn(
        "revisit", F.coalesce(F.col("first") != F.col("page_id"), F.lit(False)))
    uri = F.col("url")
    for character, code in ((r"\r", "%0D"), (r"\n", "%0A"), (r"\t", "%09"), (" ", "%20")):
        uri = F.regexp_replace(uri, character, code)
    name = lambda column: F.concat(F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    body = F.when(F.col("revisit"), "").otherwise(F.col("payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), _field("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        _field("WARC-Record-ID", name("page_id")), _field("WARC-Date", F.lit(date)), _field("WARC-Target-URI", uri),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _field("WARC-Payload-Length", F.col("size")),
        _field("WARC-Refers-To", F.when(F.col("revisit"), name("first"))),
        _field("WARC-Profile", F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _field("Content-Length", F.octet_length(body)), F.lit("\r\n"), body, F.lit("\r\n\r\n"))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"record": [gzip_member(r) for r in batch["record"]]})

    ship_package(pages.sparkSession)
    (rows.select(record.cast("binary").alias("record")).mapInPandas(packed, "record binary")
     .select(F.col("record").cast("string")).write.option("encoding", "ISO-8859-1")
     .option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(path))


class Record:
    """The record at a position of an open file, unpacked no further than asked for."""

    def __init__(self, raw, at: int):
        self.raw, self.begin, self.at, self.text = raw, at, at, bytearray()
        head = raw.read_at(24, at)
        self.stream = zlib.decompressobj(31) if head.startswith(GZIP) else None
        self.size = struct.unpack("<I", head[16:20])[0] if self.stream and head[3] & 4 and head[12:16] == b"sl\x08\0" else None

    def more(self, size: int) -> bool:
        """Add the text of the next ``size`` bytes; False at the end of the member or file."""
        if self.stream and self.stream.eof:
            return False
        piece = self.raw.read_at(size, self.at)
        self.at += len(piece)
        self.text += self.stream.decompress(piece) if self.stream else piece
        return bool(piece)

    def header(self) -> dict[str, str] | None:
        """Header fields in lower case; None for a member without content."""
        while (end := self.text.find(b"\r\n\r\n")) < 0:
            if not self.more(2048):
                if self.stream and self.stream.eof and not self.text:
                    return None
                raise ValueError(f"record cut short at byte {self.begin}")
        lines = self.text[:end].decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at byte {self.begin}")
        self.start = end + 4
        return {k.lower(): v for k, _, v in (line.partition(": ") for line in lines[1:])}

    def payload(self, length: int) -> bytes:
        while len(self.text) < self.start + length:
            missing = self.start + length - len(self.text)
            if not self.more(missing if self.size is None else max(self.begin + self.size - self.at, 1)):
                raise ValueError(f"record cut short at byte {self.begin}")
        return bytes(self.text[self.start:self.start + length])

    def end(self, length: int) -> int:
        """Where the next record starts."""
        if self.stream is None:
            return self.begin + self.start + length + 4  # two line ends follow every record
        if self.size is not None:
            return self.begin + self.size
        while self.more(1 << 16):
            self.text.clear()
        return self.at - len(self.stream.unused_data)


class WarcFile(InputPartition):
    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads = path, payloads
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Equality with header fields is tested here, on the header alone."""
        for f in filters:
            column = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if column in FIELDS and isinstance(f, (EqualTo, In, IsNotNull)):
                values = None if isinstance(f, IsNotNull) else f.value
                self.wanted.append((FIELDS[column], None if values is None else frozenset([values] if isinstance(f, EqualTo) else values)))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(self.path)
        scheme = self.path[:len(self.path) - len(root)] if self.path.endswith(root) else ""
        files = [f for f in system.get_file_info(fs.FileSelector(root, recursive=True))
                 if f.is_file and f.size and not f.base_name.startswith(("_", "."))]
        return [WarcFile(scheme + f.path) for f in sorted(files, key=lambda f: -f.size)]

    def read(self, partition: WarcFile) -> Iterator[tuple]:
        from pyarrow import fs

        system, path = fs.FileSystem.from_uri(partition.path)
        with system.open_input_file(path) as raw:
            at, size = 0, raw.size()
            while at < size:
                record = Record(raw, at)
                header = record.header()
                if header is None:
                    at = record.end(0)
                    continue
                length, payload = int(header["content-length"]), None
                wanted = not any(header.get(k) is None or v is not None and header[k] not in v for k, v in self.wanted)
                if wanted and self.payloads and header["warc-type"] != "revisit":
                    payload = record.payload(length)
                at = record.end(length)
                if wanted:
                    yield (header.get("warc-record-id"), header.get("warc-type"), header.get("warc-target-uri"),
                           header.get("warc-payload-digest"), int(header.get("warc-payload-length", length)),
                           header.get("warc-refers-to"), length, payload)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)``; option ``payloads=false`` skips all payloads."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true") == "true")


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records under ``path`` (``SCHEMA``), on any file system that PyArrow opens.

    Filters on ``record_type`` and other header columns are tested before a payload is read.
    This turns on Spark's filter pushdown for Python data sources in the session.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    path = path if "://" in path else f"file://{path}" if path.startswith("/") else path
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)
