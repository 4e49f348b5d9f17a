import hashlib
import io
import zipfile

import pytest

from foodlens.llm import archives
from tests.llm.rows import frame

PAGES = "page_id long, url string, html string, digest string"


def test_round_trip(spark, scratch_dir):
    long = "<p>é</p>" * 40
    rows = [(5, "http://a/ b\r\nX: y", long), (3, "http://b", long), (9, None, long), (3, "http://b", long), (1, "u", "short"), (2, "u", "short"),
            (4, "u", None), (None, "u", long), (7, "u", "\r\n\r\n" + long), (8, "u", "x" * 200_000)]
    archives.write_archives(frame(spark, [(*r, "d") for r in rows], PAGES).repartition(3), f"{scratch_dir}/a", package_bytes=500)
    got = archives.read_archives(spark, f"{scratch_dir}/a", payloads=True).collect()
    assert len(got) == len(rows)
    want = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        revisit = html == long and page_id != 3
        want.append((page_id or 0, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", 3 if revisit else 0, None if revisit else payload))
    key = lambda r: (*r[:5], r[5] or b"")
    found = [(r["page_id"] or 0, r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"] or 0, r["payload"] and bytes(r["payload"])) for r in got]
    assert sorted(map(key, found)) == sorted(map(key, want))


def test_empty_table(spark, scratch_dir):
    archives.write_archives(frame(spark, [], PAGES), f"{scratch_dir}/a")
    assert archives.read_archives(spark, f"{scratch_dir}/a").collect() == []


@pytest.mark.parametrize("limit", [10, 1 << 31])
def test_zip64_directories_and_range_reads(monkeypatch, limit):
    """With the limit lowered, the writer uses ZIP64 fields for every size and offset."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        file.writestr("first", b"0123456789" * 5)
        file.writestr("näme", b"abcdefghijklmnop")
        file.writestr("packed", b"x" * 100, zipfile.ZIP_DEFLATED)
        file.comment = b"PK\5\6 a comment"
    content, read = out.getvalue(), []

    def fetch(at, n):
        read.append(n)
        return content[at:at + n]

    package = archives.Package(fetch, len(content))
    read.clear()
    assert package.range("näme", 3, 4) == b"defg" and sum(read) == 8
    assert package.range("first") == b"0123456789" * 5
    with pytest.raises(ValueError):
        package.range("packed")
    with pytest.raises(ValueError):
        archives.Package(lambda at, n: content[at:at + n], len(content) - 3)
