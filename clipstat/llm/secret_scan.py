"""Secrets in texts: patterns first, then the structure of what they found.

Assignments, access keys and long hex strings are reported as they match.  Encoded strings are
decoded and reported as keys or signed tokens only if their inner structure holds: nested
lengths of a DER key, the magic string of an SSH key, or the JSON header of a signed token.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,confirmed:boolean>>"

#: Kinds in their order at equal starts; the first three are reported whatever their structure.
KINDS = ("assign", "access", "hex", "token", "key")

_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
_PEM = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----((?:[^-]++|-(?!----))++)-----END \1-----")
#: What JSON and settings files write for line ends, "/" and "=" inside a string.
_ESCAPED = re.compile(r"\\+(?:([nrt])|(/)|u003[dD])")
_PEM_HEADER = re.compile(r"^[^\S\n]*([A-Za-z][A-Za-z0-9-]*):(.*)$", re.M)
_BASE64 = re.compile(r"[A-Za-z0-9+/]{40,}={0,2}")


def der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of the DER items that fill ``data`` exactly, else None."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            wide = size & 0x7F
            if not 1 <= wide <= 4 or at + wide > len(data):
                return None
            size, at = int.from_bytes(data[at:at + wide], "big"), at + wide
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


#: Object identifiers of password-based encryption start so (PKCS #5 and PKCS #12).
_PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))


def is_key(data: bytes) -> bool:
    """True for an SSH key file, a DER sequence of a version number and further items, or an encrypted key:
    a sequence of a password-based method and the encrypted bytes."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    outer = der_items(data) if data[:1] == b"\x30" else None
    inner = der_items(outer[0][1]) if outer and len(outer) == 1 else None
    if not inner or len(inner) < 2:
        return False
    if [tag for tag, _ in inner] == [0x30, 4]:
        method = der_items(inner[0][1])
        return bool(method) and method[0][0] == 6 and method[0][1].startswith(_PASSWORD_BASED)
    return inner[0][0] == 2 and len(inner[0][1]) == 1


def decoded(value: str) -> bytes:
    """Bytes behind a hex or base64 string; empty if it is neither."""
    try:
        if re.fullmatch(r"(?:[0-9a-fA-F]{2})+", value):
            return bytes.fromhex(value)
        value = "".join(value.split()).rstrip("=").replace("-", "+").replace("_", "/")
        return base64.b64decode(value + "=" * (-len(value) % 4), validate=True)
    except (ValueError, binascii.Error):
        return b""


def is_pem_key(body: str) -> bool:
    """True if the text between the BEGIN and END lines holds a key, or by its header lines an encrypted one:
    whole cipher blocks, whose structure only the password shows."""
    body = _ESCAPED.sub(lambda m: "\n" if m[1] else m[2] or "=", body).replace("\r", "\n")
    headers = {name.lower(): value for name, value in _PEM_HEADER.findall(body)}
    data = decoded(_PEM_HEADER.sub("", body))
    return is_key(data) or bool(data) and len(data) % 8 == 0 and "ENCRYPTED" in headers.get("proc-type", "") and "dek-info" in headers


def is_signed_token(value: str) -> bool:
    """True if the header is a JSON object that names its algorithm."""
    try:
        header = json.loads(decoded(value.split(".")[0]))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def scan(text: str | None) -> list[tuple[str, int, int, bool]]:
    """Spans (kind, start, end, confirmed) by start; ``confirmed``: its value decodes to a known structure
    or, for hex strings, to at least eight different bytes."""
    text, found = text or "", []
    low = text.lower()
    if any(name in low for name in _NAMES):
        found += [("assign", m.start(), m.end(), is_signed_token(m[1]) or is_key(decoded(m[1])))
                  for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), len(m[0]) == 20) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), len(set(decoded(m[0]))) >= 8) for m in _HEX.finditer(text)]
    if "eyJ" in text:
        found += [("token", *m.span(), True) for m in _TOKEN.finditer(text) if is_signed_token(m[0])]
    blocks = [m for m in _PEM.finditer(text) if is_pem_key(m[2])] if "-----BEGIN " in text else []
    found += [("key", *m.span(), True) for m in blocks]
    for m in _BASE64.finditer(text):
        if not any(b.start() <= m.start() < b.end() for b in blocks) and is_key(decoded(m[0])):
            found.append(("key", *m.span(), True))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def find_secrets(text: Column) -> Column:
    """Array of the spans found in a text column (code points, end exclusive); empty for null texts."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "confirmed")
        return pd.Series([[dict(zip(names, x)) for x in scan(t)] for t in texts], dtype=object)

    return spans(text)
