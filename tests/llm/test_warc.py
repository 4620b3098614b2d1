"""Archives give back every payload, and store repeated ones once."""

import glob
import gzip
import hashlib
import os

from demandlake.llm.warc import parse_records, read_archives, resolve_revisits, write_archives

LONG = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 100


def test_round_trip(spark, fresh_dir):
    pages = [(i, f"http://a.example/{i}", LONG, 1) for i in range(50)] + [
        (100, "http://b.example/ x\r\ny", None, 1), (101, None, "", 1), (102, "u", "short", 1), (103, "u", "short", 1),
        (104, "u", LONG + "x", 1), (105, "u", "a" * 1000, 1), (106, "u", "a" * 1000, 1), (107, "u", "b" * 999, 1), (108, "u", "b" * 999, 1),
    ]
    path = os.path.join(fresh_dir, "archives")
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, page int").repartition(3)
    write_archives(frame, path, records_per_file=7)
    stored = read_archives(spark, path)
    assert stored.where("record_type = 'response' and payload_bytes >= 1000").count() == 3
    found = {int(r["page"]): r for r in resolve_revisits(stored).collect()}
    assert len(found) == len(pages)
    for page, _, html, _ in pages:
        payload, row = (html or "").encode(), found[page]
        assert bytes(row["payload"]) == payload
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        equal = [p for p, _, other, _ in pages if (other or "").encode() == payload]
        first = max(equal) if len(payload) >= 1000 else page
        assert row["record_type"] == ("response" if first == page else "revisit")
        assert row["original_page"] == (None if first == page else str(first))
    names = [f for part in glob.glob(path + "/part-*") for f, _ in parse_records(gzip.open(part).read())]
    assert len({f["WARC-Record-ID"] for f in names}) == len(pages)


def test_no_pages(spark, fresh_dir):
    path = os.path.join(fresh_dir, "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert resolve_revisits(read_archives(spark, path)).count() == 0


def test_captures_that_share_an_id_keep_their_payloads(spark, tmp_path):
    one, other = "a" * 1500, "b" * 1500
    pages = spark.createDataFrame([(1, "u", one), (1, "u", other), (2, "v", one), (3, "w", other)], "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/shared-ids")
    found = resolve_revisits(read_archives(spark, f"{tmp_path}/shared-ids")).collect()
    assert sorted((r["page"], bytes(r["payload"]).decode(), r["record_type"], r["original_page"]) for r in found) == [
        ("1", one, "revisit", "2"), ("1", other, "revisit", "3"), ("2", one, "response", None), ("3", other, "response", None),
    ]


def test_a_capture_of_its_own_is_no_revisit(spark, tmp_path):
    one, other = "a" * 1500, "b" * 1500
    pages = spark.createDataFrame([(1, "u", one), (1, "u", other), (2, "v", one)], "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/own")
    found = resolve_revisits(read_archives(spark, f"{tmp_path}/own")).collect()
    assert sorted((r["page"], bytes(r["payload"]).decode(), r["record_type"]) for r in found) == [
        ("1", one, "revisit"), ("1", other, "response"), ("2", one, "response"),
    ]
