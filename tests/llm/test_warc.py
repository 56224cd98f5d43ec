import base64
import gzip
import hashlib
import io
import tracemalloc

import pytest

from punctua.llm import warc
from punctua.llm.queries import run_warc_round_trip
from punctua.llm.warc_format import read_chunks, write_record
from tests.llm.support import table
from tests.support.compare import records, collect_sorted_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string, payload int"
METADATA_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)

# A synthetic payload that mimics a WARC record boundary.
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def get_expected_metadata(pages, min_revisit_bytes=0):
    payloads = {page_id: (html or "").encode() for page_id, html in pages}
    last_id_by_payload = {payloads[page_id]: page_id for page_id in sorted(payloads)}
    for page_id, payload in sorted(payloads.items()):
        response_id = (
            last_id_by_payload[payload]
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        type_and_ref = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        yield page_id, len(payload), digest(payload), *type_and_ref


def write_and_read_chunks(
    spark, archive_dir, rows, chunk_bytes=warc.CHUNK_BYTES, **options
):
    pages_df = table(spark, PAGE_SCHEMA, [(*row, 0) for row in rows])
    warc.write_archive(pages_df, str(archive_dir), warc.ArchiveOptions(**options))
    return warc.chunk_table(spark, str(archive_dir), chunk_bytes)


@pytest.mark.parametrize("least_bytes", [0, 4])
def test_duplicate_payloads_become_revisits_of_last_occurrence(
    spark, tmp_path, least_bytes
):
    pages = list(
        enumerate(
            [
                None,
                "",
                "abc",
                "abc",
                "abcd",
                "éé",
                "éé",
                WARC_LIKE_PAYLOAD,
                *["hot!"] * 300,
            ]
        )
    )
    rows = [(page_id, f"http://a.example/{page_id}", html) for page_id, html in pages]
    chunks_df = write_and_read_chunks(
        spark, tmp_path, rows, 3, min_revisit_bytes=least_bytes, shard_bytes=9000
    )
    assert collect_sorted_tuples(
        warc.record_table(chunks_df), *METADATA_COLUMNS
    ) == list(get_expected_metadata(pages, least_bytes))


def test_chunks_reassemble_payload_and_have_cumulative_digests(spark, tmp_path):
    html = WARC_LIKE_PAYLOAD * 50_000
    chunks = records(
        write_and_read_chunks(spark, tmp_path, [(1, "u", html)]).orderBy("chunk_number")
    )
    assembled = b""
    for i, chunk in enumerate(chunks):
        assembled += chunk["data"]
        assert 0 < len(chunk["data"]) <= warc.CHUNK_BYTES
        assert (chunk["chunk_number"], chunk["is_last"]) == (i, i == len(chunks) - 1)
        assert (chunk["payload_bytes"], chunk["payload_digest"]) == (
            len(assembled),
            digest(assembled),
        )
    assert assembled == html.encode()
    assert {chunk["declared_digest"] for chunk in chunks} == {
        f"sha1:{digest(assembled)}"
    }


def test_reader_streams_large_record_with_bounded_memory():
    archive = io.BytesIO()
    write_record(
        archive, {"WARC-Type": "resource"}, [memoryview(bytes(64 << 20))], level=1
    )
    archive.seek(0)
    tracemalloc.start()
    try:
        sizes = [
            len(chunk.data)
            for chunk in read_chunks(gzip.GzipFile(fileobj=archive), 1 << 16)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(sizes) == 64 << 20
    assert peak_bytes < 2 << 20


def test_handles_duplicate_rows_nulls_and_unsafe_urls(spark, tmp_path):
    rows = [(1, "u", "a"), (1, "u", "a"), (None, None, "a"), (2, "a b\r\nX: é", "b")]
    records_df = warc.record_table(write_and_read_chunks(spark, tmp_path, rows))
    assert records_df.select("record_id").distinct().count() == 4
    assert collect_sorted_tuples(
        records_df, "page_id", "url", "record_type", "refers_to"
    ) == [
        (1, "u", "response", None),
        (1, "u", "revisit", 1),
        (2, "a%20b%0D%0AX:%20é", "response", None),
        (None, "about:blank", "revisit", 1),
    ]


def test_reads_third_party_archives(spark, tmp_path):
    # Synthetic records, one with a folded header.
    info = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Date: a\r\n b\r\nContent-Length: 2\r\n\r\nhi"
    response = (
        b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http;msgtype=response\r\n"
        b"Content-Length: 29\r\n\r\nHTTP/1.0 200 OK\r\nA: b\r\n\r\nbody"
    )
    content = b"\r\n\r\n".join([info, response, b""])
    (tmp_path / "plain.warc").write_bytes(content)
    (tmp_path / "one member.warc.gz").write_bytes(gzip.compress(content))
    chunks_df = warc.chunk_table(spark, str(tmp_path))
    expected = [
        (0, "warcinfo", "a b", b"hi"),
        (len(info) + 4, "response", None, b"body"),
    ]
    assert collect_sorted_tuples(
        chunks_df, "record_offset", "record_type", "date", "data"
    ) == sorted(expected * 2)

    (tmp_path / "cut.warc").write_bytes(content[:-6])
    with pytest.raises(Exception, match="cut.warc is damaged"):
        warc.chunk_table(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert warc.record_table(write_and_read_chunks(spark, tmp_path, [])).collect() == []


def test_query_reports_metadata_for_every_page(spark, corpus, corpus_rows):
    expected = get_expected_metadata(
        (page["page_id"], page["html"]) for page in corpus_rows("pages")
    )
    assert collect_sorted_tuples(run_warc_round_trip(spark, corpus)) == list(expected)
