"""Find leaked credentials in whole texts.

Three patterns report what looks like a secret: an assignment to a name such
as ``password``, an access key id, and a long hexadecimal string. Structure
confirms more: base64 and hexadecimal strings are decoded, and reported where
the bytes are a private or public key whose nested lengths add up, or where
the string is a signed token whose header names an algorithm.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodlens.llm.text_arrays import slices

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
# A token starts its run of characters, so that each run is read once.
_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
# How a key begins: an ASN.1 sequence, the OpenSSH private format, or a length and "ssh-", "sk-" or "ecdsa-".
_ENCODED = re.compile(r"(?:M[A-P]|b3BlbnNzaC1rZXktdjEA|AAAA[A-Za-z0-9+/](?:[HXn3]N|[GWm2]V))(?=[A-Za-z0-9+/]{12})")
# Base64 may be wrapped into lines, which may be indented or joined by a written-out "\n". Long lines are read in parts.
_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[\x20\t]*"
_NEXT_PART = re.compile(rf"(?:{_BREAK})?([A-Za-z0-9+/]{{1,1024}})")
_LINE = re.compile(r"[A-Za-z0-9+/]+")
_BASE64 = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")
_LONGEST_KEY = 1 << 14  # bytes; an RSA key of 16,384 bits takes some 9,500
_PADDING = re.compile("={0,2}")
_SSH_PRIVATE = b"openssh-key-v1\0"
_HEX_KEY = re.compile(r"30[0-9A-Fa-f]{62,}")
_KEY_TAGS = {0x02, 0x03, 0x04, 0x30, 0xA0, 0xA1}
KINDS = ("assign", "access", "hex", "key", "token")


def _length(data: bytes, at: int) -> tuple[int, int] | None:
    """An ASN.1 length at ``at``: its value and where the content begins."""
    if at >= len(data):
        return None
    if data[at] < 128:
        return data[at], at + 1
    size = data[at] & 127
    if not 1 <= size <= 4 or at + 1 + size > len(data):
        return None
    return int.from_bytes(data[at + 1:at + 1 + size], "big"), at + 1 + size


def is_asn1_key(data: bytes) -> bool:
    """Whether the bytes are one sequence of whole elements, the way RSA, EC and PKCS#8 keys are."""
    if data[:1] != b"\x30" or not (outer := _length(data, 1)) or outer[0] + outer[1] != len(data):
        return False
    at, tags = outer[1], []
    while at < len(data):
        inner = _length(data, at + 1)
        if not inner or inner[0] + inner[1] > len(data):
            return False
        tags.append(data[at])
        at = inner[0] + inner[1]
    return len(tags) >= 2 and _KEY_TAGS.issuperset(tags)


class _Lines:
    """The bytes of base64 lines from ``start`` on, read no further than asked for."""

    def __init__(self, text: str, start: int):
        self.text, self.start, self.at, self.encoded = text, start, start, ""
        self.ends: dict[int, int] = {}  # by the number of characters up to the end of a part

    def read(self, start: int, stop: int) -> bytes:
        """The bytes from ``start`` to ``stop``, or as many as there are."""
        first, last = start // 3 * 4, -(-stop // 3) * 4
        parts, size = [self.encoded], len(self.encoded)
        while size < last and (line := _NEXT_PART.match(self.text, self.at)):
            parts.append(line[1])
            size += len(line[1])
            self.at = self.ends[size] = line.end()
        self.encoded = "".join(parts)
        part = self.encoded[first:last]
        part = part[:-1] if len(part) % 4 == 1 else part
        return base64.b64decode(part + "=" * (-len(part) % 4))[start % 3:stop - first // 4 * 3]

    def may_hold(self, size: int) -> bool:
        """Whether the text is long enough for so many bytes; saves reading on after a length that means nothing."""
        return size * 4 // 3 <= len(self.encoded) + len(self.text) - self.at

    def end(self, size: int) -> int | None:
        """Where the text of the first ``size`` bytes ends, if that is the end of a line."""
        at = self.ends.get(-(-size * 4 // 3))
        if at is None or self.text[at:at + 1] in _BASE64:
            return None
        return _PADDING.match(self.text, at).end()

    def skip_field(self, at: int) -> int | None:
        """Where the length-prefixed field at ``at`` ends, if it is whole."""
        head = self.read(at, at + 4)
        stop = at + 4 + int.from_bytes(head, "big")
        return stop if len(head) == 4 and self.may_hold(stop) and (stop == at + 4 or self.read(stop - 1, stop)) else None


def _asn1_key_end(lines: _Lines) -> int | None:
    head = lines.read(0, 7)
    outer = _length(head, 1)
    if not outer or head[outer[1]] not in _KEY_TAGS or sum(outer) > _LONGEST_KEY or not lines.may_hold(sum(outer)):
        return None
    return lines.end(sum(outer)) if is_asn1_key(lines.read(0, sum(outer))) else None


def _ssh_private_key_end(lines: _Lines) -> int | None:
    """The end of an OpenSSH private key; one that is cut off ends with its last line as long as the first."""
    at: int | None = len(_SSH_PRIVATE)
    for _ in range(3):  # cipher, key derivation and its options
        at = at and lines.skip_field(at)
    if at:
        fields = int.from_bytes(lines.read(at, at + 4), "big") + 1  # the public keys and the private part
        at += 4
        while at and fields:
            at, fields = lines.skip_field(at), fields - 1
    if at and (end := lines.end(at)):
        return end
    line = _LINE.match(lines.text, lines.start)
    following = re.compile(rf"{_BREAK}[A-Za-z0-9+/]{{{len(line[0])}}}(?![A-Za-z0-9+/])")
    while more := following.match(lines.text, line.end()):
        line = more
    return _PADDING.match(lines.text, line.end()).end()


def _ssh_public_key_end(lines: _Lines) -> int | None:
    """The first line end at which whole fields end, the first of them a key type."""
    if not re.match(rb"(ssh|ecdsa|sk)-[a-z0-9@.-]+", lines.read(4, 24)):
        return None
    at = lines.skip_field(0)
    if not at or not re.fullmatch(rb"[a-z0-9@.-]+", lines.read(4, at)):
        return None
    while at := lines.skip_field(at):
        if end := lines.end(at):
            return end
    return None


def _encoded_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every base64 key. Its own lengths tell where it ends, as text may follow on the next line."""
    at = 0
    while found := _ENCODED.search(text, at):
        lines = _Lines(text, found.start())
        if found[0][0] == "M":
            end = _asn1_key_end(lines)
        elif found[0][0] == "b":
            end = _ssh_private_key_end(lines)
        else:
            end = _ssh_public_key_end(lines)
        if end:
            yield found.start(), end
        at = end or found.start() + 1


def is_signed_token(text: str) -> bool:
    """Whether the part before the first dot decodes to a JSON object that names an algorithm."""
    head = text.split(".", 1)[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret in code points, by start and then in the order of KINDS."""
    if not text:
        return []
    spans = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    spans += [(*span, "key") for span in _encoded_keys(text)]
    spans += [(*m.span(), "key") for m in _HEX_KEY.finditer(text) if len(m[0]) % 2 == 0 and is_asn1_key(bytes.fromhex(m[0]))]
    spans += [(*m.span(), "token") for m in _TOKEN.finditer(text) if is_signed_token(m[0])]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def redact(text: str | None, spans: list[tuple[int, int, str]], mark: str = "[secret]") -> str | None:
    """The text with every span, overlapping ones as one, replaced by ``mark``."""
    if not spans:
        return text
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan(docs: DataFrame, text_col: str = "text", replace: bool = False) -> DataFrame:
    """All rows of ``docs`` with ``secrets``, an array of ``kind, start, end`` (end exclusive).

    With ``replace`` the secrets in the text give way to a mark; otherwise the
    text column is left out, as the spans say where to look. A null or empty
    text holds none. An existing column ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    kept = [c for c in docs.columns if replace or c != text_col]
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                texts = part[text_col].to_pylist()
                found = [find_secrets(x) for x in texts]
                if replace:
                    clean = pa.array(map(redact, texts, found), pa.string())
                    part = part.set_column(part.schema.get_field_index(text_col), text_col, clean)
                spans = pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in x] for x in found], kind)
                yield part.select(kept).append_column("secrets", spans)

    schema = docs.select(*(F.col(f"`{c}`") for c in kept), F.expr(
        "cast(array() as array<struct<kind: string, start: bigint, end: bigint>>)").alias("secrets")).schema
    return docs.mapInArrow(run, schema)
