import base64
import gzip
import hashlib
import io
from datetime import UTC, datetime
from random import Random

import pytest

from spotwatt.llm import queries, shard_files, warc_format
from spotwatt.llm.warc import ShardingConfig, list_captures, read_warc, write_warc
from spotwatt.operators.frames import create_local_dataframe
from tests.builders import collect_records, settings
from tests.llm.corpora import (
    generate_text,
    read_shared_rows,
    collect_sorted_tuples,
    with_conflicting_columns,
)

CAPTURE_TIME = datetime(2024, 5, 6, 12, tzinfo=UTC)
CAPTURE_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def create_pages_df(spark, rows):
    records = [dict(zip(("page_id", "url", "html"), row, strict=True)) for row in rows]
    return with_conflicting_columns(
        create_local_dataframe(spark, records, "page_id long, url string, html string")
    )


def compute_expected_captures(rows, min_revisit_bytes=0):
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    expected = []
    for page_id, payload in payloads:
        canonical_id = max(
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if canonical_id != page_id and len(payload) >= min_revisit_bytes
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return expected


@pytest.mark.parametrize("min_revisit_bytes", [0, 2])
def test_edge_case_pages_round_trip_and_revisit_records_refer_to_largest_id(
    spark, tmp_path, min_revisit_bytes
):
    # The second URL simulates a header injection attempt.
    rows = [
        (None, "http://a.example/", "é"),
        (1, "http://a.example/ü b\r\nWARC-Type: x", "é"),
        (2, None, None),
    ]
    rows += [(3, "", ""), (4, "u", "é"), (4, "u", "é")]
    rows += [(5, "u", "\r\n\r\nWARC/1.1\r\n\x00"), (6, "u", "<p>" * 2_000_000)]
    archive_dir = f"{tmp_path}/an archive"
    write_warc(
        create_pages_df(spark, rows[::-1]),
        archive_dir,
        CAPTURE_TIME,
        ShardingConfig(fewest_shards=3),
        min_revisit_bytes,
    )
    warc_df = read_warc(spark, archive_dir)
    assert collect_sorted_tuples(
        list_captures(warc_df), *CAPTURE_COLUMNS
    ) == compute_expected_captures(rows, min_revisit_bytes)

    records_by_id = {row["page_id"]: row for row in collect_records(warc_df)}
    assert [records_by_id[page_id]["payload"] for page_id in (1, 4, 5, 6)] == [
        None,
        *(html.encode() for *_, html in rows[-3:]),
    ]
    assert (records_by_id[1]["url"], records_by_id[2]["url"]) == (
        "http://a.example/%C3%BC%20b%0D%0AWARC-Type:%20x",
        "about:blank",
    )
    assert warc_df.select("record_id").distinct().count() == len(rows)


def test_files_are_ordered_size_limited_and_independent_of_partitioning(
    spark, tmp_path
):
    rng = Random(13)
    rows = [
        (i, f"http://example.com/{i}", generate_text(Random(i % 150), 80))
        for i in range(200)
    ]
    sharding = ShardingConfig(shard_bytes=50_000, fewest_shards=1, file_bytes=8000)
    manifest = collect_records(
        write_warc(
            create_pages_df(spark, rows), f"{tmp_path}/a", CAPTURE_TIME, sharding
        ),
        "file",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        shuffled_df = create_pages_df(spark, rng.sample(rows, len(rows))).repartition(5)
        assert (
            collect_records(
                write_warc(shuffled_df, f"{tmp_path}/b", CAPTURE_TIME, sharding), "file"
            )
            == manifest
        )

    assert (
        len({entry["shard"] for entry in manifest}) > 2
        and max(entry["file_no"] for entry in manifest) > 1
    )
    covered_ids = [
        i
        for entry in manifest
        for i in range(entry["first_page_id"], entry["last_page_id"] + 1)
    ]
    assert covered_ids == list(range(200))
    for entry in manifest:
        content = (tmp_path / "b" / entry["file"]).read_bytes()
        assert (
            len(content) <= 8000
            and hashlib.sha256(content).hexdigest() == entry["file_sha256"]
        )
        assert (
            gzip.decompress(content).count(b"WARC-Date: 2024-05-06T12:00:00Z\r\n")
            == entry["n_records"] + 1
        )


def test_file_writes_are_atomic_and_idempotent(tmp_path):
    with pytest.raises(InterruptedError), shard_files.new_file(
        tmp_path.as_uri(), "part", ".gz"
    ) as file:
        file.write(b"half")
        raise InterruptedError
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        with shard_files.new_file(tmp_path.as_uri(), "part", ".gz") as file:
            file.write(b"whole")
    assert [(path.name, path.read_bytes()) for path in tmp_path.iterdir()] == [
        (file.entry["file"], b"whole")
    ]


def test_parser_rejects_corrupted_records():
    record = gzip.decompress(
        warc_format.build_page_record(
            warc_format.Capture(1, "u", b"key"), b"payload", "today", None
        )
    )
    assert [
        payload for _, payload in warc_format.parse_records(io.BytesIO(record * 2))
    ] == [b"payload"] * 2
    for corrupted_record in (
        record.replace(b"payload", b"paylord"),
        record[:-6],
        b"x" + record,
    ):
        with pytest.raises(ValueError, match="record"):
            list(warc_format.parse_records(io.BytesIO(corrupted_record)))


def test_handles_empty_input_and_ignores_files_not_in_manifest(spark, tmp_path):
    (tmp_path / "pages-00000-0000-stray.warc.gz").write_bytes(b"left by a failed job")
    assert write_warc(create_pages_df(spark, []), str(tmp_path), CAPTURE_TIME).isEmpty()
    assert list_captures(read_warc(spark, str(tmp_path))).isEmpty()


def test_query_matches_brute_force(spark, medium_data):
    rows = [tuple(row.values()) for row in read_shared_rows(medium_data, "pages")]
    assert collect_sorted_tuples(
        queries.archived_pages(spark, medium_data), "*"
    ) == compute_expected_captures(rows)
