"""A minimal dBase III writer used to build batch files for the ingest tests."""

from __future__ import annotations

import struct

import pandas as pd

# Field layout of the written files: name, type, width, decimals.
FIELDS = [
    ("PART_NANDI", "N", 11, 0), ("NDOC", "C", 11, 0), ("DNOMBRE", "C", 60, 0),
    ("VPESNET", "N", 16, 3), ("VPESBRU", "N", 16, 3), ("VFOBSERDOL", "N", 16, 3),
    ("CPAIDES", "C", 4, 0), ("FEMB", "N", 9, 0), ("DCOM", "C", 120, 0),
    ("DMER2", "C", 60, 0), ("DMER3", "C", 60, 0), ("DMER4", "C", 60, 0), ("DMER5", "C", 60, 0),
    ("TUNIFIS", "C", 4, 0), ("QUNIFIS", "N", 16, 3), ("DDIRCON", "C", 80, 0),
]


def _cell(value, kind, width, decimals, encoding):
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return b" " * width
    if kind == "N":
        text = f"{value:.{decimals}f}" if decimals else str(int(value))
        return text.rjust(width)[:width].encode("ascii")
    return str(value).encode(encoding, errors="replace")[:width].ljust(width, b" ")


def dbf_bytes(rows: pd.DataFrame, encoding: str = "latin-1") -> bytes:
    """Encode rows (lower-case customs column names) as one DBF file."""
    record_len = 1 + sum(f[2] for f in FIELDS)
    header_len = 32 + 32 * len(FIELDS) + 1
    out = bytearray(struct.pack("<BBBBIHH20x", 3, 123, 1, 1, len(rows), header_len, record_len))
    for name, kind, width, decimals in FIELDS:
        out += name.encode("ascii").ljust(11, b"\x00") + kind.encode("ascii")
        out += b"\x00" * 4 + bytes([width, decimals]) + b"\x00" * 14
    out += b"\x0d"
    for rec in rows.to_dict("records"):
        out += b" "
        for name, kind, width, decimals in FIELDS:
            out += _cell(rec.get(name.lower()), kind, width, decimals, encoding)
    out += b"\x1a"
    return bytes(out)
