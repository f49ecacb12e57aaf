import gzip
import hashlib
from urllib.parse import urlparse

from marquee.llm.web_archive import archive_pages, read_archives

SCHEMA = "page_id long, url string, html string, digest string"


def test_round_trip_with_revisits(spark, tmp_path):
    long = "é" * 600
    pages = [(1, "http://a.org/x y\r\n", long), (2, None, long), (9, "http://b.org/ü", long), (3, "u", "short"), (4, "u", "short"),
             (5, "u", None), (6, "u", ""), (7, "u", "x\r\n\r\nWARC/1.1\r\n" * 200_000), (None, "u", "nobody"), (3, "u", "short")]
    df = spark.createDataFrame([(*p, "x") for p in pages], SCHEMA).repartition(3)
    archives = archive_pages(df, str(tmp_path / "archives"))
    rows = read_archives(archives).collect()
    assert len(rows) == len(pages) == sum(r.records for r in archives.collect())
    html = dict((p[0], p[2] or "") for p in pages)
    for r in rows:
        data = html[r.page_id].encode()
        revisit = r.page_id in (1, 2)
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 9) if revisit else ("response", None))
        assert r.html == (None if revisit else html[r.page_id])
    for path in (r.path for r in archives.collect()):
        path = urlparse(path).path
        with open(path, "rb") as file, open(f"{path}.idx") as index:
            for offset, length, key in map(str.split, index):
                file.seek(int(offset))
                assert f"WARC-Record-ID: {key}\r\n".encode() in gzip.decompress(file.read(int(length)))


def test_empty_table(spark):
    assert read_archives(archive_pages(spark.createDataFrame([], SCHEMA))).count() == 0
