import base64
import hashlib

from ticklake.llm import archives


def write(spark, folder, rows):
    spark.createDataFrame(rows, "page_id long, url string, html string, payload string").write.parquet(f"{folder}/pages.parquet")


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip(spark, tmp_path):
    html = ["<p>é\r\n\r\nWARC/1.1\r\n</p>", None, "", "x" * 300_000, "same", "same", "same", "\r\n\r\n", "same"]
    rows = [(i, None if i == 2 else f"http://a.example/{i}\n", text, "extra") for i, text in enumerate(html)]
    write(spark, tmp_path, rows)
    found = {row.page_id: row for row in archives.page_archives(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for i, _, text, _ in rows:
        last = max(j for j, _, other, _ in rows if (other or "") == (text or ""))
        expected = (i, len((text or "").encode()), digest(text), "response" if i == last else "revisit", None if i == last else last)
        assert tuple(found[i]) == expected


def test_payloads_come_back(spark, tmp_path):
    html = ["é\r\n\r\nWARC/1.1\r\n", "", "two\n\nlines\r\n"]
    write(spark, tmp_path, [(i, "http://a.example/", text, None) for i, text in enumerate(html)])
    archives.write_archives(archives.crawl_records(spark.read.parquet(f"{tmp_path}/pages.parquet")), f"{tmp_path}/out")
    rows = archives.read_archives(spark, f"{tmp_path}/out").collect()
    assert {row.page_id: row.payload for row in rows} == dict(enumerate(html))


def test_repeated_pages_keep_one_response(spark, tmp_path):
    write(spark, tmp_path, [(1, "u", "a", None), (1, "u", "a", None), (None, "u", "a", None), (None, "u", "b", None)])
    found = archives.page_archives(spark, str(tmp_path)).collect()
    assert sorted((str(row.page_id), row.record_type, row.refers_to) for row in found if row.payload_digest == digest("a")) == [
        ("1", "response", None), ("1", "revisit", 1), ("None", "revisit", 1)
    ]


def test_empty_table(spark, tmp_path):
    write(spark, tmp_path, [])
    assert archives.page_archives(spark, str(tmp_path)).collect() == []
