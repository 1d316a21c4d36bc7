"""Archives of pages made up for the tests, some damaged on purpose."""

import base64
import gzip
import hashlib
import random

import pytest

from grantscape.llm.warc import record, salvage, scan_archives, write_warc

DATE = "2024-05-01T00:00:00Z"


def sha1(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_round_trip_with_revisits(spark, tmp_path):
    rows = [(1, "http://a.org/1", "same é"), (2, "http://a.org/ 2\r\nX: y", "same é"), (3, None, "other"), (4, "http://b.org", None), (5, "http://b.org", ""),
            (6, "u", "long " * 300_000), (7, "u", "WARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"), (9, "u", "twice"), (9, "u", "twice"), (None, "u", "twice")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string").repartition(3)
    write_warc(pages, f"{tmp_path}/w")
    found = scan_archives(spark, f"{tmp_path}/w").collect()
    assert not [x for x in found if x.problem]
    greatest = {}
    for i, _, html in rows:
        greatest[html or ""] = max(greatest.get(html or "", i or 0), i or 0)
    expected = []
    for i, _, html in rows:
        first = greatest[html or ""]
        expected.append((f"urn:page:{i or ''}", "response", None, sha1(html or ""), len((html or "").encode()), (html or "").encode()) if i == first else
                        (f"urn:page:{i or ''}", "revisit", f"urn:page:{first}", sha1(html or ""), len((html or "").encode()), b""))
    assert sorted(((x.record_id, x.record_type, x.refers_to, x.payload_digest, x.payload_bytes, bytes(x.payload)) for x in found), key=str) == sorted(expected, key=str)
    assert {x.url for x in found} == {"http://a.org/1", "http://a.org/%202%0D%0AX:%20y", None, "http://b.org", "u"}


def test_small_payloads_are_never_revisited_and_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", x) for i, x in enumerate(["ab", "ab", "abcd", "abcd"])], "page_id int, url string, html string")
    write_warc(pages, f"{tmp_path}/w", least_bytes=3)
    assert sorted((x.record_id, x.record_type, x.payload) for x in scan_archives(spark, f"{tmp_path}/w", payloads=False).collect()) == [
        ("urn:page:0", "response", None), ("urn:page:1", "response", None), ("urn:page:2", "revisit", None), ("urn:page:3", "response", None)]
    write_warc(pages.limit(0), f"{tmp_path}/none")
    assert scan_archives(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("packed", [True, False])
def test_damage_costs_only_the_records_it_hits(packed):
    draw = random.Random(1)
    members = [record("response", f"n{i}", DATE, "u", bytes(draw.choices(b"abc \r\n<>", k=draw.choice([0, 50, 5000, 60_000])))) for i in range(40)]
    members = members if packed else [gzip.decompress(x) for x in members]
    for trial in range(60):
        parts, hit = list(members), set(draw.sample(range(40), draw.choice([1, 2, 5])))
        for i in hit:
            part = bytearray(parts[i])
            at = draw.randrange(len(part))
            match trial % 4:
                case 0: part[at] ^= 0xFF
                case 1: del part[at:]
                case 2: part[at:at] = b"\0junk WARC/1.0\r\n\x1f\x8b\x08\x00"
                case 3: part = part[at + 1:]
            parts[i] = bytes(part)
        data, found = b"".join(parts), None
        found = list(salvage(data))
        kept = {x.fields["warc-record-id"] for x in found if not x.problem}
        assert kept >= {f"<n{i}>" for i in range(40) if i not in hit}
        # Every byte belongs to a record, to a gap, or to blank lines between plain records.
        at = 0
        for x in found:
            assert not data[at:x.offset].strip(b"\r\n")
            at = x.offset + x.length
        assert not data[at:].strip(b"\r\n")


def test_one_member_may_hold_many_records():
    plain = [gzip.decompress(record("response", f"n{i}", DATE, None, b"x" * i)) for i in range(4)]
    found = list(salvage(gzip.compress(plain[0] + plain[1].replace(b"Content-Length: ", b"Content-Length: 9") + plain[2] + plain[3])))
    assert [x.fields.get("warc-record-id") for x in found] == ["<n0>", None, "<n2>", "<n3>"] and found[1].problem == "length does not fit"
    assert list(salvage(b"")) == [] and [x.problem for x in salvage(b"no archive")] == ["no record starts here"]
