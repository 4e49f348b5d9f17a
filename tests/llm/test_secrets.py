"""Every credential below is made up for the test."""

import base64
import json
import random
import re
import string
import time

import pytest

from foodlens.llm import secrets
from tests.llm.rows import SCHEMA, documents, frame


def asn1(tag, body):
    size = len(body)
    head = bytes([size]) if size < 128 else bytes([0x82]) + size.to_bytes(2, "big")
    return bytes([tag]) + head + body


KEY = asn1(0x30, asn1(2, b"\0") + asn1(2, bytes(range(1, 129))) + asn1(2, b"\1\0\1"))
TOKEN = ".".join(base64.urlsafe_b64encode(x).decode().rstrip("=") for x in (json.dumps({"alg": "HS256"}).encode(), b'{"sub":"x"}', b"sig"))


@pytest.mark.parametrize("text, found", [
    ("é password = 'hunter2hunter2'!", ["assign:2:28"]),
    ("API_KEY:short", []),
    ("token: secret: abcdefghij", []),
    ("apikey=secret=abcdefghij", ["assign:0:24"]),
    ("AKIA" + "Z" * 12 + " AKIASHORT", ["access:0:16"]),
    ("x" + "0a" * 16 + "g" + "0a" * 15, ["hex:1:33"]),
    ("paſſword=abcdefghij", []),
    ("key " + base64.b64encode(KEY).decode(), [f"key:4:{4 + len(base64.b64encode(KEY))}"]),
    ("key " + base64.b64encode(KEY[:-1]).decode(), []),
    ("see " + TOKEN, [f"token:4:{4 + len(TOKEN)}"]),
    ("see eyJub3RoaW5nIjoxfQ.eyJ4IjoxfQ.c2ln", []),
])
def test_spans(text, found):
    assert [f"{k}:{a}:{b}" for a, b, k in secrets.find_secrets(text)] == found


def ssh(*fields):
    return b"".join(len(x).to_bytes(4, "big") + x for x in fields)


SHORT_KEY = asn1(0x30, asn1(2, b"\0") + asn1(0x30, asn1(6, b"+ep")) + asn1(4, asn1(4, bytes(range(32)))))  # 48 bytes, no padding
SSH_PUBLIC = ssh(b"ssh-ed25519", bytes(range(32)))
SSH_PRIVATE = b"openssh-key-v1\0" + ssh(b"none", b"none", b"") + b"\0\0\0\1" + ssh(SSH_PUBLIC, bytes(range(136)))


@pytest.mark.parametrize("key", [SHORT_KEY, KEY, SSH_PUBLIC, SSH_PRIVATE])
@pytest.mark.parametrize("width, line_end", [(1000, "\n"), (64, "\n"), (64, "\r\n"), (64, "\n    "), (64, "\\n"), (70, "\\r\\n")])
def test_keys_end_where_their_lengths_say(key, width, line_end):
    text = base64.b64encode(key).decode()
    text = line_end.join(text[k:k + width] for k in range(0, len(text), width))
    for after in ("", "Ordinary text follows", "-----END PRIVATE KEY-----"):
        found = secrets.find_secrets(f"é {text}{line_end}{after}")
        assert [x for x in found if x[2] == "key"] == [(2, 2 + len(text), "key")]
    found = secrets.find_secrets(f"{text}{line_end}{text}")
    assert [x for x in found if x[2] == "key"] == [(0, len(text), "key"), (len(text) + len(line_end), 2 * len(text) + len(line_end), "key")]


def test_key_behind_other_characters_of_its_run():
    text = base64.b64encode(KEY).decode()
    assert [x for x in secrets.find_secrets(f"MAIN{text}") if x[2] == "key"] == [(4, 4 + len(text), "key")]


def test_key_that_is_cut_off_hides_no_other_lines():
    text = base64.b64encode(SSH_PRIVATE).decode()[:210]
    lines = "\n".join(text[k:k + 70] for k in range(0, 210, 70))
    found = secrets.find_secrets(f"{lines}\nOrdinary\nwords\nfollow\nhere")
    assert [x for x in found if x[2] == "key"] == [(0, len(lines), "key")]


@pytest.mark.parametrize("part", ["eyJ", "eyJa.", "MIIB", "MIIPIjANBgkq", "AAAAB3NzaC1y", "b3BlbnNzaC1rZXktdjEA", "30", "token=", "M"])
def test_time_grows_with_the_text(part):
    """A million characters take seconds, where going over the rest of the text at each start would take hours."""
    started = time.process_time()
    secrets.find_secrets(part * (1_000_000 // len(part)))
    assert time.process_time() - started < 20


PLAIN = {"assign": r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?[ ]*[:=][ ]*["']?"""}


def plain_spans(text):
    """Spans of the three patterns, found character by character."""
    found = []
    for kind, letters, head, least in (("assign", string.ascii_letters + string.digits + "+/_.=-", PLAIN["assign"], 8),
                                       ("access", string.ascii_uppercase + string.digits, "AKIA", 12), ("hex", "0123456789abcdef", "", 32)):
        at = 0
        while at < len(text):
            start = re.compile(head).match(text, at)
            end = start.end() if start else at
            while start and end < len(text) and text[end] in letters:
                end += 1
            if not start or end == start.end():
                at += 1
                continue
            if end - start.end() >= least:
                found.append((at, end, kind))
            at = end
    return sorted(found, key=lambda x: (x[0], secrets.KINDS.index(x[2])))


def test_patterns_equal_a_plain_search():
    """Invented strings of the characters that matter to the patterns."""
    rng = random.Random(4)
    parts = ["password", "Token", "api_key", "SECRET", "=", ":", " ", '"', "'", "AKIA", "0123456789abcdef", "ff", "Z9Z9Z9", "x-y", "é", "\n", "."]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 25)))
        assert [x for x in secrets.find_secrets(text) if x[2] in ("assign", "access", "hex")] == plain_spans(text), text


def test_hex_key_counts_twice():
    text = KEY.hex()
    assert [k for _, _, k in secrets.find_secrets(text)] == ["hex", "key"]
    assert secrets.redact("a " + text + " b", [(2, 2 + len(text), "hex"), (2, 2 + len(text), "key")]) == "a [secret] b"


def test_frame_keeps_rows_and_columns(spark):
    rows = documents(5) + [(0, "x password=abcdefgh1 y", None, None, None)]
    got = secrets.scan(frame(spark, rows), replace=True).collect()
    assert len(got) == len(rows)
    texts = {r["doc_id"]: r["text"] for r in got}
    long_hex = next(r[0] for r in rows if r[1] and r[1].startswith("aaaa"))  # one letter, but a hexadecimal digit
    assert texts == {r[0]: r[1] for r in rows} | {0: "x [secret] y", long_hex: "[secret]"}
    assert secrets.scan(frame(spark, [], SCHEMA)).collect() == []
