"""Tests for WARC archives: round trip, determinism, file rolling and atomic commit."""

import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest

from reelwise.llm import files, queries
from reelwise.llm.warc import read_archives, write_archives
from tests.llm.corpora import TextGenerator, to_row_counts, id_order, stored, table

COLUMNS = "page_id url html"


@pytest.fixture(scope="module")
def pages() -> list[tuple]:
    # All pages and URLs are synthetic, including the page that mimics WARC headers.
    generator = TextGenerator(3)
    duplicate_body = generator.text(300)
    fake_headers = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    bodies = (
        [duplicate_body] * 30
        + [generator.text(n) for n in range(0, 300, 5)]
        + [generator.text(200_000)]
    )
    bodies += ["é" * 500, "é" * 500, "x" * 999, "x" * 999, None, "", fake_headers]
    generator.random.shuffle(bodies)
    rows = [(n, f"https://site.example/{n}/é", body) for n, body in enumerate(bodies)]
    rows += [
        (500, None, duplicate_body),
        (500, None, duplicate_body),
        (-1, "a\r\nPage-ID: 7", duplicate_body),
    ]
    return [
        *rows,
        (-1, "a\r\nPage-ID: 7", duplicate_body),
        (-1, "", "other"),
        (None, None, duplicate_body),
    ]


def expected_records(pages: list[tuple]) -> Counter:
    max_id_by_html = {
        html: page_id for page_id, html in sorted(_filter_valid_pages(pages))
    }
    records = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = len(payload) >= 1_000 and page_id not in (
            None,
            max_id_by_html.get(html),
        )
        type_and_ref = (
            ("revisit", max_id_by_html[html]) if is_revisit else ("response", None)
        )
        records.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    return Counter(records)


def _filter_valid_pages(pages: list[tuple]) -> list[tuple]:
    return [
        (page_id, html) for page_id, _, html in pages if page_id is not None and html
    ]


def archives(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def test_round_trip_returns_intact_pages_in_id_order(spark, pages, tmp_path):
    manifest = write_archives(
        table(spark, pages, COLUMNS), str(tmp_path), 8_000, n_ranges=4
    )
    result = read_archives(spark, str(tmp_path))
    summary = to_row_counts(
        result, "page_id", "stated_bytes", "stated_sha1", "record_type", "refers_to"
    )
    assert summary == expected_records(pages)

    records = sorted(result.collect(), key=lambda record: record.file)
    assert [record.page_id for record in records] == sorted(
        (row[0] for row in pages), key=id_order
    )
    payloads = {record.record_id: record.payload for record in records}
    assert len(payloads) == len(pages)
    restored = [
        (row.page_id, payloads[row.refers_to_record or row.record_id])
        for row in records
    ]
    assert Counter(restored) == Counter(
        (row[0], (row[2] or "").encode()) for row in pages
    )

    contents = archives(tmp_path)
    digests = {
        name: hashlib.sha256(content).hexdigest() for name, content in contents.items()
    }
    assert dict(manifest.select("file", "sha256").collect()) == digests
    assert len(contents) > 4 and sorted(map(len, contents.values()))[-2] < 10_000
    warcinfo_header = b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    assert all(
        gzip.decompress(content).startswith(warcinfo_header)
        for content in contents.values()
    )


def test_output_is_independent_of_row_order_and_partitioning(spark, pages, tmp_path):
    write_archives(table(spark, pages, COLUMNS), f"{tmp_path}/a", 8_000, n_ranges=4)
    reversed_df = table(spark, pages[::-1], COLUMNS).coalesce(1)
    write_archives(reversed_df, f"{tmp_path}/b", 8_000, n_ranges=4)
    assert archives(tmp_path / "a") == archives(tmp_path / "b")


def test_interrupted_write_preserves_committed_data_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def fail_before_manifest_write(manifest_df, path):
        manifest_df.collect()
        raise InterruptedError

    old_df, new_df = (
        table(spark, [(1, "u", html)], COLUMNS) for html in ("old", "new")
    )
    write_archives(old_df, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_output", fail_before_manifest_write)
        write_archives(new_df, str(tmp_path))
    assert to_row_counts(read_archives(spark, str(tmp_path)), "payload") == {
        (b"old",): 1
    }
    write_archives(new_df, str(tmp_path))
    assert to_row_counts(read_archives(spark, str(tmp_path)), "payload") == {
        (b"new",): 1
    }
    assert len(archives(tmp_path)) == 2 and not list(tmp_path.glob("*.open"))


def test_truncated_archive_raises_error(spark, tmp_path):
    write_archives(table(spark, [(1, "u", "text")], COLUMNS), str(tmp_path))
    (path,) = tmp_path.glob("*.warc.gz")
    # Truncate the file to simulate corruption.
    path.write_bytes(path.read_bytes()[:-5])
    with pytest.raises(Exception, match="manifest's size"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_manifest(spark, tmp_path):
    assert write_archives(table(spark, [], COLUMNS), str(tmp_path)).count() == 0
    assert read_archives(spark, str(tmp_path)).count() == 0


def test_archive_pages_query_on_medium_dataset(spark, medium_dir):
    result = queries.archive_pages(spark, medium_dir)
    expected = expected_records(stored(medium_dir, "pages", *COLUMNS.split()))
    assert to_row_counts(result, *result.columns[:5]) == expected
