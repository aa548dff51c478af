import base64
import hashlib
import io
import random
import re
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from tests.llm.support import (
    make_corpus_df,
    sort_rows,
    random_text,
    collect_sorted_rows,
)
from wavemart.llm import warc, warc_format

SCHEMA = "page_id bigint, url string, html string, payload string, sha256 string"
CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)


def make_pages_df(spark, rows):
    return make_corpus_df(spark, [(*row, "x", "x") for row in rows], SCHEMA)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def site():
    """Return synthetic pages that share one template. A third are the same error page."""
    rng = random.Random(5)
    menu = random_text(rng, 300)
    bodies = (
        random_text(rng, 40) if page_id % 3 else "Not found" for page_id in range(600)
    )
    return [
        (page_id, f"https://example.org/{page_id}", f"<nav>{menu}</nav><p>{body}</p>")
        for page_id, body in enumerate(bodies)
    ]


@pytest.fixture(scope="module")
def archived(spark, site, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("site") / "archives"
    warc.write_archives(
        make_pages_df(spark, site), str(archive_dir), CAPTURED_AT, file_bytes=20_000
    )
    return archive_dir


def test_pages_round_trip_and_payloads_are_deduplicated(spark, site, archived):
    records_df = warc.read_archives(spark, str(archived))
    assert collect_sorted_rows(warc.restore_pages(records_df)) == sort_rows(site)
    revisits_df = records_df.filter("record_type = 'revisit'")
    assert collect_sorted_rows(
        revisits_df, "page_id", "refers_to", "payload"
    ) == sort_rows((page_id, 0, None) for page_id in range(3, 600, 3))
    assert records_df.select("record_id").distinct().count() == records_df.count()


def test_each_file_has_a_dictionary_frame_followed_by_standard_warc_records(archived):
    paths = sorted(archived.glob("[!.]*"))
    warc_bytes = b""
    assert len(paths) > 3 and all(path.name.endswith(".warc.zst") for path in paths)
    for path in paths:
        content = path.read_bytes()
        magic, size = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = zstandard.get_frame_parameters(content[8 + size :])
        assert frame.dict_id == dictionary.dict_id() != 0 and frame.has_checksum
        decompressor = zstandard.ZstdDecompressor(dictionary)
        decompressed = decompressor.stream_reader(
            io.BytesIO(content), read_across_frames=True
        ).read()
        assert decompressed.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        warc_bytes += decompressed
    assert warc_bytes.count(b"\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n") == 600 + len(
        paths
    )
    (original_id,) = set(re.findall(rb"WARC-Refers-To: (\S+)", warc_bytes))
    assert (
        warc_bytes.count(b"WARC-Type: response\r\nWARC-Record-ID: " + original_id) == 1
    )


def test_record_is_fetched_by_offset_and_dictionary_improves_compression(
    spark, site, archived
):
    entry = (
        warc.read_archives(spark, str(archived), payloads=False)
        .filter("page_id = 7")
        .first()
    )
    record = warc.fetch_record(spark, entry.file, entry.offset, entry.length)
    assert entry.payload is None and (7, record.url, record.payload.decode()) == site[7]
    assert entry.length < len(zstandard.compress(record.payload)) / 2


def test_edge_case_pages_produce_expected_records(spark, out):
    long_html = "é😀\0" * 2_000_000
    warc_like_html = "\r\n\r\nWARC/1.1\r\n\r\n" + warc_format.EMPTY_FRAME
    rows = [
        (5, None, None),
        (6, "", ""),
        (None, "a", ""),
        (None, "b", "alone"),
        (-1, "c", long_html),
    ]
    rows += [
        (2, "d", warc_like_html),
        (2, "d", warc_like_html),
        (9, "e f\r\nPage-ID: 1\r\né", warc_like_html),
    ]
    warc.write_archives(make_pages_df(spark, [*rows, (9, "g", "other")]), out)
    records_df = warc.read_archives(spark, out).filter("record_type <> 'warcinfo'")
    expected = [
        (5, "about:blank", "", None),
        (6, "about:blank", "", 5),
        (None, "a", "", 5),
        (None, "b", "alone", None),
        (-1, "c", long_html, None),
        *[(2, "d", warc_like_html, None)] * 2,
        (9, "e%20f%0D%0APage-ID:%201%0D%0A%C3%A9", warc_like_html, 2),
        (9, "g", "other", None),
    ]
    actual = collect_sorted_rows(
        records_df, "page_id", "url", "payload_bytes", "payload_digest", "refers_to"
    )
    assert actual == sort_rows(
        (page_id, url, len(html.encode()), digest(html), refers_to)
        for page_id, url, html, refers_to in expected
    )
    assert collect_sorted_rows(warc.restore_pages(records_df)) == sort_rows(
        row[:3] for row in expected
    )


def test_small_payloads_are_not_deduplicated_and_large_lookups_use_shuffle_join(
    spark, out, monkeypatch
):
    monkeypatch.setattr(warc, "MAX_BROADCAST_BYTES", 0)
    rows = [(1, "a", "four"), (2, "b", "four"), (3, "c", "five!"), (4, "d", "five!")]
    warc.write_archives(make_pages_df(spark, rows), out, min_revisit_bytes=5)
    records_df = warc.read_archives(spark, out)
    assert collect_sorted_rows(
        records_df.filter("record_type = 'revisit'"), "page_id", "refers_to"
    ) == [(4, 3)]
    assert collect_sorted_rows(warc.restore_pages(records_df)) == rows


def test_failed_write_preserves_archives_and_empty_input_clears_them(spark, out):
    warc.write_archives(make_pages_df(spark, [(1, "a", "kept")]), out)
    with pytest.raises(Exception, match="level"):
        warc.write_archives(make_pages_df(spark, [(2, "b", "lost")]), out, level=99)
    assert collect_sorted_rows(warc.restore_pages(warc.read_archives(spark, out))) == [
        (1, "a", "kept")
    ]
    warc.write_archives(make_pages_df(spark, []), out)
    assert warc.read_archives(spark, out).collect() == [] == list(Path(out).iterdir())


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-30], lambda data: data[:-30] + bytes(30)]
)
def test_corruption_error_reports_file_and_offset(archived, damage):
    # The file is corrupted on purpose.
    content = damage(min(archived.glob("pages-*")).read_bytes())
    with pytest.raises(
        warc_format.CorruptArchiveError, match="cut.warc.zst is damaged at byte"
    ):
        list(warc_format.read_records(memoryview(content), "cut.warc.zst"))


def test_reads_file_without_dictionary():
    content = zstandard.compress(
        warc_format.build_info_record("2024-05-06T07:08:09Z", "plain")
    )
    ((offset, length, record),) = warc_format.read_records(
        memoryview(content), "plain.warc.zst"
    )
    assert (offset, length, record.record_type) == (0, len(content), "warcinfo")


def test_salvage_loses_only_records_overlapping_the_corrupt_range(archived):
    # The file is corrupted on purpose.
    original = max(map(Path.read_bytes, archived.glob("pages-*")), key=len)
    rng = random.Random(2)
    original_entries = list(warc_format.read_records(memoryview(original), "whole"))
    assert list(warc_format.salvage_records(memoryview(original))) == original_entries
    for _ in range(200):
        start = rng.randrange(original_entries[0][0], len(original))
        end = min(len(original), start + rng.choice([4, 40, 900]))
        content = (
            original[:start]
            + bytes(byte ^ 0x55 for byte in original[start:end])
            + original[end:]
        )
        salvaged = list(warc_format.salvage_records(memoryview(content)))
        ((offset, length, _),) = (
            entry for entry in salvaged if entry[2].record_type == "damaged"
        )
        assert offset <= start and end <= offset + length
        intact = [
            entry
            for entry in original_entries
            if entry[0] + entry[1] <= start or end <= entry[0]
        ]
        assert [
            entry for entry in salvaged if entry[2].record_type != "damaged"
        ] == intact
    for content in (
        original[:3],
        original[:8],
        original[:40],
        original[:40] + bytes(40) + original[80:],
    ):
        ((offset, length, record),) = warc_format.salvage_records(memoryview(content))
        assert (offset, length, record.record_type) == (0, len(content), "damaged")


def test_salvage_restores_intact_pages_from_corrupt_archives(
    spark, site, archived, tmp_path
):
    corrupt_entry = (
        warc.read_archives(spark, str(archived), payloads=False)
        .filter("page_id = 7")
        .first()
    )
    for path in archived.glob("pages-*"):
        content = bytearray(path.read_bytes())
        if corrupt_entry.file.endswith(path.name):
            # The record's checksum is corrupted on purpose.
            content[corrupt_entry.offset + corrupt_entry.length - 1] ^= 1
        (tmp_path / path.name).write_bytes(content)
    records_df = warc.read_archives(spark, str(tmp_path), salvage=True)
    assert records_df.filter("record_type = 'damaged'").count() == 1
    assert collect_sorted_rows(warc.restore_pages(records_df)) == sort_rows(
        site[:7] + site[8:]
    )


def test_recrawl_stores_only_new_payloads(spark, site, archived, tmp_path):
    initial_df = warc.read_archives(spark, str(archived))
    recrawl_dir = tmp_path / "recrawl"
    changed_pages = [(page_id, url, "<p>New</p>") for page_id, url, _ in site[:2]]
    recrawl_pages = [
        *changed_pages,
        *site[2:],
        (-1, "https://example.org/moved", site[1][2]),
    ]
    index_df = warc.build_payload_index(initial_df)
    warc.write_archives(
        make_pages_df(spark, recrawl_pages),
        str(recrawl_dir),
        archived=index_df.union(index_df),
    )

    recrawl_df = warc.read_archives(spark, str(recrawl_dir))
    assert collect_sorted_rows(
        recrawl_df.filter("record_type = 'response'"), "page_id"
    ) == [(0,)]
    assert collect_sorted_rows(
        recrawl_df.filter("record_type = 'revisit'"), "page_id", "refers_to"
    ) == sort_rows(
        [
            (1, 0),
            (-1, 1),
            *((page_id, page_id if page_id % 3 else 0) for page_id in range(2, 600)),
        ]
    )
    assert collect_sorted_rows(
        warc.restore_pages(initial_df.union(recrawl_df))
    ) == sort_rows(site + recrawl_pages)

    warc_bytes = b"".join(
        warc_format.create_decompressor(content)
        .stream_reader(content, read_across_frames=True)
        .read()
        for content in map(Path.read_bytes, recrawl_dir.glob("*.warc.zst"))
    )
    references = re.findall(
        r"Refers-To: (\S+)\r\n.*\r\nWARC-Refers-To-Date: (\S+)", warc_bytes.decode()
    )
    responses_df = initial_df.union(recrawl_df).filter("record_type = 'response'")
    assert len(references) == 600 and set(references) <= set(
        collect_sorted_rows(responses_df, "record_id", "date")
    )


def test_recrawl_keeps_edge_case_pages_and_never_overwrites_referenced_archives(
    spark, tmp_path
):
    old_dir = str(tmp_path / "old")
    new_dir = str(tmp_path / "new")
    old_pages = [(None, None, "no id"), (1, "a", "tiny")]
    new_pages = [
        (5, "b", "no id"),
        (5, "b", "no id"),
        (None, "c", "no id"),
        (1, "a", "tiny"),
    ]
    warc.write_archives(make_pages_df(spark, old_pages), old_dir, CAPTURED_AT)
    index_df = warc.build_payload_index(warc.read_archives(spark, old_dir))
    with pytest.raises(ValueError, match="write to another"):
        warc.write_archives(make_pages_df(spark, new_pages), old_dir, archived=index_df)
    with pytest.raises(Exception, match="read without payloads"):
        warc.build_payload_index(
            warc.read_archives(spark, old_dir, payloads=False)
        ).collect()

    warc.write_archives(
        make_pages_df(spark, new_pages), new_dir, min_revisit_bytes=5, archived=index_df
    )
    records_df = warc.read_archives(spark, old_dir).union(
        warc.read_archives(spark, new_dir)
    )
    assert collect_sorted_rows(
        records_df.filter("record_type = 'revisit'"), "page_id"
    ) == [(5,), (5,), (None,)]
    assert collect_sorted_rows(
        warc.restore_pages(records_df), "page_id", "html"
    ) == sort_rows((page_id, html) for page_id, _, html in old_pages + new_pages)
