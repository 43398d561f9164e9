"""Archives written and read back, on small made-up pages with odd rows."""

from __future__ import annotations

import gzip
import hashlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from threadwork.llm.warc import read_archives, write_archives

SCHEMA = "page_id bigint, url string, html string, digest string, kind int"


def made_up_pages():
    big = "<p>é</p>\r\n\r\n" * 200
    rows = [(i, f"http://a.example/{i}", f"page {i} " * (i * 5)) for i in range(60)]
    rows += [(100 + i, "http://b.example/", big) for i in range(40)]
    rows += [(200, "http://c.example/a b\r\nX: 1", "small"), (201, "http://c.example/ü", "small"), (202, None, None),
             (203, "", ""), (None, "http://d.example/", big), (None, None, None), (139, "http://b.example/", big),
             (50, "http://e.example/", "other text " * 99), (50, "http://a.example/50", "page 50 " * 250),
             (300, "http://f.example/", "x" * 3_000_000)]
    return [(*r, "d", 7) for r in rows]


def expected(rows, least):
    pages = defaultdict(list)
    for page_id, _, html, *_ in rows:
        pages[(html or "").encode()].append(page_id)
    out = Counter()
    for payload, ids in pages.items():
        ids.sort(key=lambda i: (i is not None, i or 0), reverse=True)
        for k, i in enumerate(ids):
            again = k > 0 and len(payload) >= least
            out[i, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response",
                ids[0] if again else None] += 1
    return out


def test_pages_come_back(spark, out_dir):
    rows = made_up_pages()
    pages = spark.createDataFrame(rows, SCHEMA).repartition(5)
    manifest = write_archives(pages, f"{out_dir}/a", file_bytes=2_000).collect()
    assert sum(m["records"] for m in manifest) == len(rows)
    assert len(manifest) > 8 and all(m["size"] < 2_000 + 10_000 for m in manifest)
    found = read_archives(spark, f"{out_dir}/a")
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert Counter(tuple(r) for r in found.select(*columns).collect()) == expected(rows, 1000)
    full = Counter(r["payload"] for r in found.where("record_type = 'response'").select("payload").collect())
    assert set(full) == {(r[2] or "").encode() for r in rows}
    # Every file is ordinary gzip, and writing again gives the same bytes.
    write_archives(pages, f"{out_dir}/b", file_bytes=2_000)
    for m in manifest:
        data = Path(out_dir, "a", m["file"]).read_bytes()
        assert hashlib.sha1(data).hexdigest() == m["digest"]
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        assert data == Path(out_dir, "b", m["file"]).read_bytes()


def test_damaged_and_empty_archives(spark, out_dir):
    pages = spark.createDataFrame([(1, "u", "text " * 400, "d", 1)], SCHEMA)
    name = write_archives(pages, f"{out_dir}/a").first()["file"]
    file = Path(out_dir, "a", name)
    info, page = gzip.decompress(file.read_bytes()).split(b"\r\n\r\nWARC/1.1")
    damaged = b"WARC/1.1" + page.replace(b"text text", b"text next", 1)
    file.write_bytes(gzip.compress(info + b"\r\n\r\n") + gzip.compress(damaged))
    with pytest.raises(Exception, match="damaged"):
        read_archives(spark, f"{out_dir}/a").collect()
    assert write_archives(pages.limit(0), f"{out_dir}/b").count() == 0
    assert read_archives(spark, f"{out_dir}/b").count() == 0
