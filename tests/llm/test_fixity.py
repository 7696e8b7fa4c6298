"""Tests for WARC I/O and replica fixity audits, using synthetic pages and injected corruption."""

import base64
import gzip
import hashlib
import shutil
import zlib
from datetime import UTC, datetime
from itertools import accumulate

import pyarrow as pa
import pytest

from skuloom.llm.fixity import MerkleForest, audit_replicas
from skuloom.llm.kernels import warc_files
from skuloom.llm.warc import scan_warc, write_warc
from tests.llm.support import generate_prose, table
from tests.support import assert_scalable, rows, collect_tuples

CAPTURED_AT = datetime(2025, 1, 1, tzinfo=UTC)
PAGES = [
    (i, f"https://site.example/{i}", f"<p>{generate_prose(i, 60)}</p>")
    for i in range(60)
]
SMALL_TREE_OPTIONS = {"range_bytes": 2000, "fanout": 4}


class Replicas:
    """Identical replicas of one WARC file, with helpers to corrupt and audit them."""

    def __init__(self, spark, root, names, compressed=True):
        self.spark = spark
        self.folders = {name: str(root / f"copy {name}") for name in names}
        first_dir, *other_dirs = self.folders.values()
        filename = write_warc(
            table(spark, "pages", PAGES).coalesce(1),
            first_dir,
            CAPTURED_AT,
            compressed=compressed,
        ).first()["file"]
        for other_dir in other_dirs:
            shutil.copytree(first_dir, other_dir)
        self.paths = {name: root / f"copy {name}" / filename for name in names}
        self.spans = collect_tuples(
            scan_warc(spark, {"first": first_dir}), "offset", "length"
        )

    def splice(self, name, offset, length, replacement):
        content = self.paths[name].read_bytes()
        self.paths[name].write_bytes(
            content[:offset] + replacement + content[offset + length :]
        )

    def flip(self, name, record_index):
        offset = sum(self.spans[record_index]) - 30
        self.splice(name, offset, 1, bytes([self.paths[name].read_bytes()[offset] ^ 1]))

    def audit(self, *columns):
        return collect_tuples(
            assert_scalable(
                audit_replicas(self.spark, self.folders, **SMALL_TREE_OPTIONS)
            ),
            "replica",
            "status",
            *columns,
        )


def test_edge_case_pages_round_trip(spark, tmp_path):
    warc_like_html = "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    pages = [
        (None, None, None),
        (1, "a b\r\nż", ""),
        (2, "u", warc_like_html),
        (2, "u", warc_like_html),
        (3, "v", generate_prose(1, 600_000)),
    ]
    source_df = table(spark, "pages", pages).selectExpr("*", "1 AS file", "2 AS text")
    files = rows(
        write_warc(source_df, str(tmp_path / "warc"), CAPTURED_AT, file_bytes=1 << 20)
    )
    file_contents = {
        file["file"]: (tmp_path / "warc" / file["file"]).read_bytes() for file in files
    }

    records = rows(scan_warc(spark, {"only": str(tmp_path / "warc")}))
    members = [
        file_contents[record["file"]][record["offset"] :][: record["length"]]
        for record in records
    ]
    assert (
        sum(map(len, members))
        == sum(file["n_bytes"] for file in files)
        == sum(map(len, file_contents.values()))
    )
    assert all(
        record["sound"] and record["digest"] == hashlib.sha256(member).digest()
        for record, member in zip(records, members)
    )
    blocks = [
        gzip.decompress(member).split(b"\r\n\r\n", 1)[1][:-4].decode()
        for member in members
    ]
    assert sorted(blocks) == sorted(html or "" for *_, html in pages)


def test_external_records_are_validated_against_declared_digests(spark, tmp_path):
    declared_digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    record = f"WARC/1.0\r\nwarc-block-digest: sha1:{declared_digest}\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "other.warc").write_bytes(
        (record + "stray bytes" + record.replace("hello", "jello")).encode()
    )
    assert [
        is_valid
        for _, is_valid in collect_tuples(
            scan_warc(spark, {"only": str(tmp_path)}), "offset", "sound"
        )
    ] == [True, False, False]


@pytest.mark.parametrize("compressed", [True, False])
def test_flipped_bits_are_located_in_either_replica(spark, tmp_path, compressed):
    replicas = Replicas(spark, tmp_path, "ab", compressed)
    for name, record_index in (("a", 0), ("b", 31), ("b", 59)):
        replicas.flip(name, record_index)
    assert replicas.audit("offset", "length", "target_uri", "good_replica") == [
        ("a", "corrupt", *replicas.spans[0], PAGES[0][1], "b"),
        ("b", "corrupt", *replicas.spans[31], PAGES[31][1], "a"),
        ("b", "corrupt", *replicas.spans[59], PAGES[59][1], "a"),
    ]


def test_traverses_only_the_mismatched_merkle_branch(spark, tmp_path):
    replicas = Replicas(spark, tmp_path, "abc")
    replicas.flip("b", 40)
    forest = MerkleForest.build(spark, replicas.folders, **SMALL_TREE_OPTIONS)
    roots = dict(collect_tuples(forest.roots(), "replica", "root"))
    assert len(forest.levels) > 2 and roots["a"] == roots["c"] != roots["b"]
    assert {row["offset"] // 2000 for row in rows(forest.suspect_leaves())} == {
        replicas.spans[40][0] // 2000
    }


def test_majority_vote_detects_altered_missing_and_moved_records(spark, tmp_path):
    replicas = Replicas(spark, tmp_path, "abc", compressed=False)
    replicas.splice("a", replicas.paths["a"].read_bytes().index(b"2025-01"), 4, b"1999")
    replicas.splice("b", *replicas.spans[57], b"")
    assert replicas.audit("target_uri") == [
        ("a", "altered", PAGES[0][1]),
        ("b", "missing", PAGES[57][1]),
        ("b", "moved", PAGES[58][1]),
        ("b", "moved", PAGES[59][1]),
        ("c", "intact", None),
    ]


def test_audit_reports_empty_file_and_corruption_with_no_good_replica(spark, tmp_path):
    replicas = Replicas(spark, tmp_path, "abc")
    replicas.flip("a", 5)
    replicas.flip("b", 5)
    replicas.paths["c"].write_bytes(b"")
    assert replicas.audit("good_replica") == [
        ("a", "corrupt", None),
        ("b", "corrupt", None),
        *[("c", "missing", "a")] * 59,
    ]


def test_empty_collection_has_no_findings(spark, tmp_path):
    assert (
        write_warc(table(spark, "pages", []), str(tmp_path / "a"), CAPTURED_AT).count()
        == 0
    )
    assert audit_replicas(spark, {"a": str(tmp_path / "a")}).count() == 0


def foreign_record(number, *fields, n_words=60):
    block = generate_prose(number, n_words).encode()
    digest_header = f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}"
    lines = [
        "WARC/1.1",
        *fields,
        f"WARC-Record-ID: <{number}>",
        digest_header,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def write_external_replicas(root, name, **contents):
    for replica, content in contents.items():
        (root / replica).mkdir()
        (root / replica / name).write_bytes(content)
    return {replica: str(root / replica) for replica in contents}


@pytest.mark.parametrize(
    "name, pack", [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_supports_arbitrary_header_count_and_length(spark, tmp_path, name, pack):
    uri = "https://site.example/" + "x" * (2 << 20)
    records = [
        foreign_record(0, *(f"WARC-Concurrent-To: <{i}>" for i in range(300))),
        foreign_record(1, "X-Note: " + "y" * (2 << 20), f"WARC-Target-URI: {uri}"),
        foreign_record(
            2,
            "X-Note: folded",
            "\tContent-Length: 1",
            "WARC-Target-URI:",
            " https://site.example/2",
        ),
    ]
    content = b"".join(map(pack, records))
    replica_dirs = write_external_replicas(tmp_path, name, a=content, b=content)
    assert collect_tuples(audit_replicas(spark, replica_dirs), "replica", "status") == [
        ("a", "intact"),
        ("b", "intact"),
    ]
    assert collect_tuples(
        scan_warc(spark, {"a": replica_dirs["a"]}), "record_id", "target_uri"
    ) == [("<0>", None), ("<1>", uri), ("<2>", "https://site.example/2")]


@pytest.mark.parametrize(
    "number, old, new",
    [(57, b" ka", b" KA"), (0, b"Content-Length: ", b"Content-Length:9")],
)
def test_locates_corrupt_record_in_single_member_gzip_file(
    spark, tmp_path, number, old, new
):
    records = [foreign_record(i) for i in range(100)]
    corrupted = [
        record.replace(old, new, i == number) for i, record in enumerate(records)
    ]
    contents = {
        "a": gzip.compress(b"".join(corrupted), mtime=0),
        "b": gzip.compress(b"".join(records), mtime=0),
    }
    findings_df = audit_replicas(
        spark,
        write_external_replicas(tmp_path, "whole.warc.gz", **contents),
        **SMALL_TREE_OPTIONS,
    )
    assert collect_tuples(
        findings_df, "replica", "status", "record_id", "inner_offset", "good_length"
    ) == [
        ("a", "corrupt", None, None, len(contents["b"])),
        (
            "a",
            "corrupt",
            f"<{number}>",
            sum(map(len, records[:number])),
            len(records[number]),
        ),
        ("b", "intact", None, None, None),
    ]


@pytest.mark.parametrize("rest", [b"", b"\xff" * 500], ids=["cut_off", "undecodable"])
def test_only_records_after_gzip_stream_error_are_missing(spark, tmp_path, rest):
    compressor = zlib.compressobj(wbits=31)
    head = compressor.compress(
        b"".join(map(foreign_record, range(57)))
    ) + compressor.flush(zlib.Z_SYNC_FLUSH)
    tail = (
        compressor.compress(b"".join(map(foreign_record, range(57, 60))))
        + compressor.flush()
    )
    findings_df = audit_replicas(
        spark,
        write_external_replicas(
            tmp_path, "whole.warc.gz", a=head + rest, b=head + tail
        ),
    )
    assert collect_tuples(findings_df, "replica", "status", "record_id") == [
        ("a", "corrupt", None),
        *(("a", "missing", f"<{i}>") for i in range(57, 60)),
        ("b", "intact", None),
    ]


def test_reads_gzip_members_of_any_size_and_record_count_with_bounded_buffer(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(warc_files, "_BUFFER_BYTES", 50_000)
    records = [
        foreign_record(i, n_words=40_000 if i % 90 == 1 else 200) for i in range(300)
    ]
    groups = [records[:1], records[1:200], records[200:201], records[201:]]
    members = [gzip.compress(b"".join(group)) for group in groups]
    (tmp_path / "mixed.warc.gz").write_bytes(b"".join(members))

    expected = []
    for offset, member, group in zip(
        accumulate(map(len, members), initial=0), members, groups
    ):
        inner_records = (
            zip(accumulate(map(len, group), initial=0), group) if len(group) > 1 else []
        )
        expected += [
            (offset, inner_offset, hashlib.sha256(content).digest())
            for inner_offset, content in [*inner_records, (None, member)]
        ]
    file_batch = pa.record_batch(
        {"replica": ["a"], "file": ["mixed"], "path": [str(tmp_path / "mixed.warc.gz")]}
    )
    result = pa.Table.from_batches(warc_files.scan_files([file_batch])).to_pylist()
    assert [
        (row["offset"], row["inner_offset"], row["digest"]) for row in result
    ] == expected
    assert all(row["sound"] for row in result)
