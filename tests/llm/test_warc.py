import base64
import gzip
import hashlib
import random

from lakeloom.llm.warc import plan_records, read_archives, record_bytes, salvage, write_archives


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_pages_come_back_from_archives(spark, scratch):
    bodies = [b"same", b"same", b"", None, b"WARC/1.1\r\nnot a record\r\n\r\n", bytes(range(256)) * 50, b"same", b"one"]
    pages = spark.createDataFrame([(i, f"http://x/é {i}\n", b, "x") for i, b in enumerate(bodies)] + [(None, None, b"one", "y")],
                                  "page_id int, url string, payload binary, record_type string")
    write_archives(plan_records(pages), f"{scratch}/out", records_per_file=2)
    rows = read_archives(spark, f"{scratch}/out").collect()
    assert all(r.gap is None for r in rows) and len(rows) == len(bodies) + 1
    by_id = {r.record_id: r for r in rows}
    assert by_id["1"].record_type == "revisit" and by_id["1"].refers_to == "0" and by_id["6"].refers_to == "0"
    assert by_id["3"].refers_to == "2" and by_id[None].refers_to == "7"
    for i in (0, 2, 4, 5, 7):
        assert by_id[str(i)].payload == bodies[i] and by_id[str(i)].record_type == "response"
    assert all(r.payload_digest == digest(bodies[int(r.record_id)] or b"") for r in rows if r.record_id)


def test_short_payloads_are_stored_again_when_asked(spark):
    pages = spark.createDataFrame([(1, "u", b"ab"), (2, "u", b"ab"), (3, "u", b"abcd"), (4, "u", b"abcd")],
                                  "page_id int, url string, payload binary")
    got = {r.page_id: r.record_type for r in plan_records(pages, revisit_bytes=3).collect()}
    assert got == {1: "response", 2: "response", 3: "response", 4: "revisit"}
    assert plan_records(pages.limit(0)).count() == 0


def test_damage_costs_only_the_damaged_records():
    # The damage is made up for the test.
    raw = [record_bytes(i, "u", digest(b), "response", None, b) for i, b in enumerate([b"a" * 500, b"b" * 500, b"c" * 500])]
    packed = [gzip.compress(r) for r in raw]
    for parts in (raw, packed):
        for hurt in (0, 1, 2):
            broken = bytearray(parts[hurt])
            broken[len(broken) // 2] ^= 0xFF
            found = [*salvage(b"".join(parts[:hurt]) + bytes(broken) + b"".join(parts[hurt + 1:]))]
            assert [f["warc-record-id"] for *_, gap, f, _ in found if gap is None] == [
                f"<urn:page:{i}>" for i in range(3) if i != hurt]
            gaps = [(a, b) for a, b, gap, *_ in found if gap]
            start = sum(map(len, parts[:hurt]))
            assert gaps == [(start, start + len(broken))]
    cut = b"".join(packed)[:-5]
    assert [x[2] for x in salvage(cut)] == [None, None, None, "damaged gzip member"]  # only a checksum is cut
    assert [x[2] for x in salvage(b"".join(packed)[:-12])] == [None, None, "damaged gzip member"]
    assert [*salvage(b"")] == [] and [x[:2] for x in salvage(b"noise")] == [(0, 5)]
    assert [x[2] for x in salvage(raw[0] + b"junk\n" + packed[1])] == [None, "no record starts here", None]


def test_records_before_the_damage_in_a_member_are_kept():
    # The damage is made up for the test.
    bodies = [bytes(random.Random(i).choices(range(97, 123), k=90_000)) for i in range(3)]
    raw = [record_bytes(i, "u", digest(b), "response", None, b) for i, b in enumerate(bodies)]
    member, after = gzip.compress(b"".join(raw)), gzip.compress(record_bytes(9, "u", digest(b"z"), "response", None, b"z"))

    def read(broken):
        found = [*salvage(bytes(broken) + after)]
        assert found[-1][:2] == (len(broken), len(broken) + len(after)) and found[-1][4] == b"z"
        return [x[4] for x in found[:-1] if x[2] is None], [x[:3] for x in found if x[2]]

    checksum = bytearray(member)
    checksum[-6] ^= 0xFF
    kept, gaps = read(checksum)
    assert kept == bodies and len(gaps) == 1 and len(member) - 16 <= gaps[0][0] < gaps[0][1] == len(member)
    cut = member[:len(member) // 2]
    kept, gaps = read(cut)
    assert kept == bodies[:1] and len(gaps) == 1 and gaps[0][1] == len(cut)
    nameless = gzip.compress(b"".join(r.replace(b"WARC-Payload-Digest", b"X-Digest") for r in raw))
    assert read(nameless[:-8] + bytes(8)) == ([], [(0, len(nameless), "damaged gzip member")])
