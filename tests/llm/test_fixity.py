"""Tests for WARC round trips and replica audits. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import random
import shutil
import tracemalloc
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from tallyloom.__main__ import get_module_jobs, main
from tallyloom.llm import jobs
from tallyloom.llm.fixity import MerkleTrees, audit_replicas
from tallyloom.llm.warc import (
    BufferedFileView,
    load_archives,
    rename_archive_files,
    pack_archives,
    read_records,
    save_archives,
    scan,
)
from tests.llm.support import generate_text
from tests.support import assert_rows_equal, get_input_data_dir

PAGES_SCHEMA = "page_id bigint, url string, html string, archive int"
FILES_SCHEMA = "archive string, content binary"
CAPTURED_AT = datetime(2020, 2, 2, tzinfo=UTC)


def record(page_id, block=None):
    block = block or f"page {page_id:04d}".encode()
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    id_fields = f"WARC-Record-ID: <urn:{page_id:04d}>\r\nPage-ID: {page_id:04d}"
    header = f"WARC/1.0\r\n{id_fields}\r\nWARC-Block-Digest: sha1:{digest}\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


RECORDS = [record(page_id) for page_id in range(400)]
RECORD_SIZE = len(RECORDS[0])


def build_archive_with_changes(changes):
    return b"".join(
        changes.get(page_id, original) for page_id, original in enumerate(RECORDS)
    )


def make_corrupt_record(page_id):
    return RECORDS[page_id].replace(b"page", b"pagE")


def test_pages_round_trip_through_valid_gzip_files(spark, table, tmp_path):
    rng = random.Random(0)
    valid_pages = [
        (page_id, f"https://example.org/{page_id}?a=b", generate_text(rng, 50, "cc"))
        for page_id in range(60)
    ]
    valid_pages += [
        valid_pages[0],
        (-1, "https://example.org/", record(1).decode()),
        (99, "urn:huge", "long " * 4_000_000),
    ]
    pages_df = table(
        [
            (*page, 0)
            for page in [*valid_pages, (None, None, None), (7, "a\r\nb é", "")]
        ],
        PAGES_SCHEMA,
    )
    save_archives(
        pack_archives(pages_df.repartition(2), CAPTURED_AT, archive_bytes=4000),
        str(tmp_path / "warc"),
    )
    rename_archive_files(spark, str(tmp_path / "warc"))

    files = list(tmp_path.rglob("[0-9]*.warc.gz"))
    assert len(files) > 4 and all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    sanitized_pages = [(None, "about:blank", ""), (7, "a%0D%0Ab%20%C3%A9", "")]
    expected = [
        (page_id, url, html.encode())
        for page_id, url, html in valid_pages + sanitized_pages
    ]
    assert_rows_equal(
        read_records(load_archives(spark, str(tmp_path / "warc"))).select(
            "page_id", "url", "block"
        ),
        expected,
    )


def test_archive_names_are_preserved_without_renaming_files(spark, table, tmp_path):
    files = {
        name: gzip.compress(RECORDS[i])
        for i, name in enumerate(["0.warc.gz", "a+b 100%41=é.gz", "x/y.gz"])
    }
    save_archives(table(files.items(), FILES_SCHEMA), f"{tmp_path}/batch")
    (tmp_path / "notes.txt").write_text("no archive")
    loaded_df = load_archives(spark, str(tmp_path)).select("archive", "content")
    assert_rows_equal(
        loaded_df, [(f"batch/{name}", content) for name, content in files.items()]
    )
    assert len(list(tmp_path.rglob("part-*.txt"))) == len(files)


def test_manifest_supports_single_replica_audit_and_overrides_majority(spark, tmp_path):
    changes = {
        7: make_corrupt_record(7),
        120: record(120, b"rewritten"),
        300: RECORDS[301],
        301: RECORDS[300],
        399: record(900),
    }
    for replica, content in {
        "a": build_archive_with_changes({}),
        "b": build_archive_with_changes(changes),
        "c": build_archive_with_changes(changes),
    }.items():
        (tmp_path / replica).mkdir()
        (tmp_path / replica / "one.warc").write_bytes(content)
    (tmp_path / "a" / "two.warc").write_bytes(record(500))
    a, b, c, manifest_dir = (f"{tmp_path}/{name}" for name in ("a", "b", "c", "seal"))
    jobs.seal_archives(spark, a, manifest_dir)

    statuses = {
        7: "corrupt",
        120: "altered",
        300: "moved",
        301: "moved",
        399: "missing",
        500: "missing",
        900: "unsealed",
    }
    expected_single = [
        (page_id, status, b if status == "moved" else None)
        for page_id, status in statuses.items()
    ]
    assert_rows_equal(
        jobs.audit_archives(spark, b, manifest_dir).select(
            "page_id", "status", "repair_from"
        ),
        expected_single,
    )
    expected_all = [
        (replica, page_id, status, None if page_id == 900 else a)
        for replica in (b, c)
        for page_id, status in statuses.items()
    ]
    report_df = jobs.audit_archives(spark, f"{a},{b},{c}", manifest_dir)
    assert_rows_equal(
        report_df.select("replica", "page_id", "status", "repair_from"), expected_all
    )


def test_bit_flip_affects_only_the_containing_record():
    members = [gzip.compress(record_bytes, mtime=0) for record_bytes in RECORDS[:3]]
    offsets = [
        0,
        len(members[0]),
        len(members[0]) + len(members[1]),
        sum(map(len, members)),
    ]
    for position in range(offsets[1], offsets[2]):
        content = bytearray(b"".join(members))
        content[position] ^= 1 << position % 8
        spans = list(scan(bytes(content)))
        assert [(span.start, span.stop) for span in spans] == list(
            zip(offsets, offsets[1:])
        )
        assert [span.block for span in spans] in (
            [b"page 0000", block, b"page 0002"] for block in (None, b"page 0001")
        )


def test_streamed_and_in_memory_reads_return_same_records(spark, tmp_path):
    rng = random.Random(3)
    # Pad records so their first bytes fall on either side of a search chunk boundary.
    padded_records = {
        page_id: b"\0" * (65_520 + page_id) + RECORDS[page_id] for page_id in range(20)
    }
    changes = padded_records | {
        30: make_corrupt_record(30),
        31: record(31, RECORDS[5]),
        32: record(32, rng.randbytes(9 << 20)),
    }
    (tmp_path / "plain 100%41.warc").write_bytes(
        build_archive_with_changes(changes)[:-7]
    )
    members = [
        gzip.compress(changes.get(page_id, original), 1)
        for page_id, original in enumerate(RECORDS)
    ]
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(members)[:-7])

    loaded_df, streamed_df = (
        load_archives(spark, str(tmp_path), limit) for limit in (1 << 30, 0)
    )
    assert (
        loaded_df.where("stream_from IS NOT NULL").isEmpty()
        and streamed_df.where("content IS NOT NULL").isEmpty()
    )
    expected = read_records(loaded_df).collect()
    assert sum(row.is_readable for row in expected) == 398 + 378
    assert sorted(read_records(streamed_df).collect()) == sorted(expected)


def test_streaming_scan_uses_bounded_memory(tmp_path):
    path = tmp_path / "large.warc"
    path.write_bytes(record(1, b"x" * 100_000) * 400)
    with pa.OSFile(str(path)) as file:
        tracemalloc.start()
        n_records = sum(
            span.block is not None
            for span in scan(BufferedFileView(file, window_bytes=2 << 20))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert n_records == 400 and peak_bytes < path.stat().st_size / 5


def test_audit_reports_location_and_replica_for_each_corruption_type(table):
    shared_changes = {40: make_corrupt_record(40)}
    contents = {
        "a": build_archive_with_changes(
            shared_changes | {7: make_corrupt_record(7), 250: record(250, b"version a")}
        ),
        "b": build_archive_with_changes(
            shared_changes
            | {120: record(120, b"rewritten"), 250: record(250, b"version b"), 399: b""}
        ),
        "c": build_archive_with_changes(
            shared_changes | {300: RECORDS[301], 301: RECORDS[300]}
        )
        + b"junk",
    }
    replicas = {
        replica: [("one", content), ("two", record(500))]
        for replica, content in contents.items()
    }
    replicas["c"][1] = ("two", None)
    report_df = audit_replicas(
        {replica: table(files, FILES_SCHEMA) for replica, files in replicas.items()},
        leaf_bytes=500,
        fan_out=4,
    )

    expected = [
        ("a", "one", 7 * RECORD_SIZE, 7, "corrupt", "b"),
        ("b", "one", 120 * RECORD_SIZE, 120, "altered", "a"),
    ]
    expected += [
        ("b", "one", None, 399, "missing", "a"),
        ("c", "two", None, 500, "missing", "a"),
    ]
    expected += [("c", "one", 400 * RECORD_SIZE, None, "corrupt", None)]
    for replica in contents:
        expected += [
            (replica, "one", 40 * RECORD_SIZE, None, "corrupt", None),
            (replica, "one", 250 * RECORD_SIZE, 250, "disputed", None),
        ]
        positions = {300: 301, 301: 300} if replica == "c" else {300: 300, 301: 301}
        expected += [
            (replica, "one", position * RECORD_SIZE, page_id, "moved", "a")
            for page_id, position in positions.items()
        ]
    rows = report_df.select(
        "replica", "archive", "offset", "page_id", "status", "repair_from"
    ).collect()
    assert_rows_equal([row for row in rows if row.status != "intact"], expected)
    assert len(rows) == 3 * 401 + 1


def test_audit_matches_record_by_record_comparison_on_random_corruption(table):
    rng = random.Random(4)
    sampled_ids = {
        (replica, file): rng.sample(range(400), rng.randint(0, 6))
        for replica in "ab"
        for file in "wxyz"
    }
    nonadjacent_ids = {
        file_key: {page_id for page_id in ids if page_id - 1 not in ids}
        for file_key, ids in sampled_ids.items()
    }
    contents = {
        file_key: build_archive_with_changes(
            {page_id: make_corrupt_record(page_id) for page_id in ids}
        )
        for file_key, ids in nonadjacent_ids.items()
    }
    expected = [
        (
            *file_key,
            page_id * RECORD_SIZE,
            (
                "intact"
                if content[page_id * RECORD_SIZE :][:RECORD_SIZE] == original
                else "corrupt"
            ),
        )
        for file_key, content in contents.items()
        for page_id, original in enumerate(RECORDS)
    ]
    replicas = {
        replica: table(
            [(file, contents[replica, file]) for file in "wxyz"], FILES_SCHEMA
        )
        for replica in "ab"
    }
    assert_rows_equal(
        audit_replicas(replicas, leaf_bytes=999).select(
            "replica", "archive", "offset", "status"
        ),
        expected,
    )


def test_scan_accepts_long_headers_and_multi_record_gzip_members():
    long_record = RECORDS[0].replace(
        b"Page-ID", b"WARC-Target-URI: " + b"x" * (3 << 20) + b"\r\nPage-ID"
    )
    shared_member = gzip.compress(RECORDS[1] + RECORDS[2])
    actual = [
        (span.start, span.block)
        for span in scan(long_record + shared_member + gzip.compress(long_record))
    ]
    offsets = [0, len(long_record), len(long_record), len(long_record + shared_member)]
    assert actual == list(
        zip(offsets, [b"page 0000", b"page 0001", b"page 0002", b"page 0000"])
    )


def test_audit_distinguishes_same_filename_in_different_directories(spark, tmp_path):
    for path, page_id in {"a/s1": 1, "a/s2": 2, "b/s1": 2, "b/s2": 1}.items():
        (tmp_path / path).mkdir(parents=True)
        (tmp_path / path / "0.warc").write_bytes(RECORDS[page_id])
    report_df = jobs.audit_archives(spark, f"{tmp_path}/a,{tmp_path}/b/").select(
        "archive", "page_id", "status"
    )
    assert_rows_equal(
        report_df,
        [
            (f"{subdir}/0.warc", page_id, "missing")
            for subdir in ("s1", "s2")
            for page_id in (1, 2)
        ],
    )


def test_merkle_traversal_reaches_only_the_corrupt_leaf(table):
    files = {
        "a": build_archive_with_changes({}),
        "b": build_archive_with_changes({123: make_corrupt_record(123)}),
    }
    replicas = {
        replica: table([("one", content), ("two", RECORDS[0] * 2)], FILES_SCHEMA)
        for replica, content in files.items()
    }
    trees = MerkleTrees(replicas, leaf_bytes=4 * RECORD_SIZE, fan_out=5)
    roots = {(row.replica, row.archive): row.sha256 for row in trees.roots().collect()}
    assert len(trees.levels) == 4 and len(roots) == 4
    assert (
        roots["a", "one"] != roots["b", "one"]
        and roots["a", "two"] == roots["b", "two"]
    )
    assert_rows_equal(
        trees.suspect_records().select("offset"),
        [(page_id * RECORD_SIZE,) for page_id in range(120, 124)] * 2,
    )


@pytest.mark.parametrize(
    "files, expected",
    [([], []), ([(None, RECORDS[0] * 2, 1)], [("a", "intact"), ("b", "missing")] * 2)],
)
def test_audit_reports_all_records_missing_from_empty_replica(table, files, expected):
    report_df = audit_replicas(
        {
            "a": table(files, f"{FILES_SCHEMA}, replica int"),
            "b": table([], FILES_SCHEMA),
        }
    )
    assert_rows_equal(report_df.select("replica", "status"), expected)


def test_cli_audit_detects_truncated_archive(spark, tmp_path):
    roots = jobs.archive_pages(
        spark,
        get_input_data_dir("sf0.001"),
        f"{tmp_path}/a",
        "2020-02-02T00:00:00Z",
        True,
    ).collect()
    replica_dir = shutil.copytree(
        tmp_path / "a", tmp_path / "b", ignore=shutil.ignore_patterns("*.crc")
    )
    truncated_file = next(replica_dir.rglob("0*.gz"))
    truncated_file.write_bytes(truncated_file.read_bytes()[:-9])
    main(
        [
            "audit_archives",
            f"{tmp_path}/a,{tmp_path}/b",
            "--result",
            f"{tmp_path}/report",
        ],
        get_module_jobs(jobs),
    )
    report_df = spark.read.parquet(f"{tmp_path}/report").select(
        "replica", "archive", "status", "repair_from"
    )
    assert_rows_equal(
        report_df, [(f"{tmp_path}/b", truncated_file.name, "corrupt", f"{tmp_path}/a")]
    )
    assert truncated_file.name in {root.archive for root in roots}
