import hashlib

from pyarrow import fs

from tabprep.llm.warc import read_warc, write_warc

BIG, OTHER = b"x" * 1000, "é".encode() * 700


def test_round_trip(spark, tmp_path):
    rows = [(1, "http://a/1", BIG), (2, None, BIG), (7, "http://a/ 7\r\nX: y", BIG), (3, "u", b"x" * 999), (4, "u", b"x" * 999),
            (5, "http://a/5", None), (6, "", b""), (8, "u", OTHER), (8, "u", OTHER), (8, "v", BIG[:-1] + b"\r\n\r\n"),
            (9, "u", b"\r\n\r\nWARC/1.1\r\n"), (None, "n", BIG)]
    folder = str(tmp_path / "w")
    docs = spark.createDataFrame(rows, "id long, url string, payload binary")
    manifest = write_warc(docs, folder, roll_bytes=600).collect()
    assert sum(m.records for m in manifest) == len(rows) and len(manifest) > 2
    files = {f.base_name for f in fs.LocalFileSystem().get_file_info(fs.FileSelector(folder)) if f.is_file}
    assert files == {m.file for m in manifest}
    got = read_warc(spark, folder).collect()
    want = sorted((str(k), len(p or b""), hashlib.sha1(p or b"").hexdigest(),
                   "revisit" if p == BIG and k != 7 else "response") for k, _, p in rows)
    assert sorted((str(r.id), r.payload_bytes, r.payload_digest, r.record_type) for r in got) == want
    for r in got:
        assert (r.refers_to == 7) == (r.record_type == "revisit")
        assert r.payload is None if r.refers_to else hashlib.sha1(r.payload).hexdigest() == r.payload_digest
    first = {f: open(f"{folder}/{f}", "rb").read() for f in files}
    again = str(tmp_path / "again")
    write_warc(docs, again, roll_bytes=600)
    assert all(open(f"{again}/{f}", "rb").read() == data for f, data in first.items())


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path / "w")
    assert write_warc(spark.createDataFrame([], "id long, url string, payload binary"), folder).count() == 0
    assert read_warc(spark, folder).count() == 0
