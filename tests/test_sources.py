import struct
import zipfile
import zlib
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldsmith import workspace
from foldsmith.sources import delimited, png, storage
from foldsmith.sources.archives import extract_archives
from foldsmith.sources.files import (
    with_file_content,
    copy_files,
    list_files,
    read_labelled_folder,
)
from foldsmith.sources.outputs import JobOutput
from tests.awkward import EDGE_CASE_FILE_NAMES, EDGE_CASE_STRINGS
from tests.support import read_csv_output

ID_TEXT_SCHEMA = "id long, text string"
ARCHIVE_MEMBERS = {
    "empty": b"",
    **{f"a/b c/{name}": name.encode() for name in EDGE_CASE_FILE_NAMES},
    **{f"many/{number}": bytes([number % 256]) * 50 for number in range(1000)},
}


def write_zip(path, members):
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.mkdir("bare")
        for name, content in members.items():
            archive.writestr(name, content)


def test_csv_round_trip_handles_edge_case_strings(spark, tmp_path):
    df = spark.createDataFrame(
        list(enumerate([*EDGE_CASE_STRINGS, None])), ID_TEXT_SCHEMA
    )
    delimited.csv_writer(df).save(str(tmp_path / "rows"))
    result_df = delimited.read_csv(spark, str(tmp_path / "rows"), df.schema).sort("id")
    assert [row.text for row in result_df.collect()] == [
        text or None for text in [*EDGE_CASE_STRINGS, None]
    ]


@pytest.mark.parametrize(
    "content", ["text,id\n1,2\n", "id,text\nnot a number,x\n", "id,text,extra\n1,x,y\n"]
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, content):
    (tmp_path / "rows.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        delimited.read_csv(
            spark, str(tmp_path / "rows.csv"), StructType.fromDDL(ID_TEXT_SCHEMA)
        ).collect()


def test_read_csv_splits_large_quoted_file_into_partitions(spark, tmp_path):
    (tmp_path / "rows.csv").write_text(
        "id,text\n" + f'1,"a, ""b"" {"c" * 1000}"\n' * 10_000
    )
    df = delimited.read_csv(
        spark, str(tmp_path / "rows.csv"), StructType.fromDDL(ID_TEXT_SCHEMA)
    )
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) > 1
    assert sum(partition_sizes) == 10_000


def test_schema_inference_keeps_text_columns_as_strings(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("id,fare,ticket\n1,2.5,007\n")
    schema = delimited.infer_csv_schema(
        spark, str(tmp_path / "rows.csv"), text_columns=["ticket"]
    )
    assert delimited.read_csv(spark, str(tmp_path / "rows.csv"), schema).collect() == [
        (1, 2.5, "007")
    ]


def test_read_csv_columns_resolves_columns_by_name(spark, tmp_path):
    contents = {
        "a.csv": 'id,note,text\n1,"x, y",one\n',
        "b.csv": "text,id\r\ntwo,2\r\n",
        "c.csv": "id\n3\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    paths = [str(tmp_path / name) for name in contents]
    assert delimited.read_csv_columns(
        spark, paths[:2], StructType.fromDDL(ID_TEXT_SCHEMA)
    ).collect() == [(1, "one"), (2, "two")]
    with pytest.raises(ValueError, match="lacks the columns"):
        delimited.read_csv_columns(spark, paths, StructType.fromDDL(ID_TEXT_SCHEMA))


def test_read_delimited_text_splits_on_first_separator_only(spark, tmp_path):
    (tmp_path / "a.txt").write_text('ID,Text\n1|| a||"b" \n')
    (tmp_path / "b.txt").write_text("ID,Text\n2||ID,Text\n3|||\n")
    result_df = delimited.read_delimited_text(
        spark, str(tmp_path), "||", "ID,Text"
    ).sort("id")
    assert result_df.collect() == [(1, ' a||"b" '), (2, "ID,Text"), (3, "|")]


def test_archive_extraction_is_parallel_and_resumable(spark, tmp_path):
    source = tmp_path / "zips"
    target = tmp_path / "out put"
    write_zip(source / "nested" / "all.zip", ARCHIVE_MEMBERS)
    (source / "notes.txt").write_text("not an archive")

    def extract():
        members_df = extract_archives(spark, str(source), str(target))
        assert members_df.select(F.spark_partition_id()).distinct().count() > 1
        return dict(members_df.collect())

    assert extract() == dict.fromkeys(ARCHIVE_MEMBERS, True)
    (target / "many" / "3").write_bytes(b"cut short")
    assert extract() == {name: name == "many/3" for name in ARCHIVE_MEMBERS}
    files = with_file_content(list_files(spark, str(target)), str(target)).collect()
    assert sorted(files) == sorted(
        (name, len(content), content) for name, content in ARCHIVE_MEMBERS.items()
    )


def test_archive_extraction_rejects_path_traversal(spark, tmp_path):
    # Synthetic malicious archive (Zip Slip).
    write_zip(tmp_path / "zips" / "bad.zip", {"a/../../escaped": b"x"})
    with pytest.raises(Exception, match="points outside"):
        extract_archives(spark, str(tmp_path / "zips"), str(tmp_path / "out"))
    assert not (tmp_path / "escaped").exists()


def test_files_are_labelled_by_parent_directory(spark, tmp_path):
    (tmp_path / "train" / "10").mkdir(parents=True)
    (tmp_path / "train" / "10" / "a").write_bytes(b"x")
    (tmp_path / "loose").write_bytes(b"y")
    rows = read_labelled_folder(spark, str(tmp_path)).sort("file_path").collect()
    assert rows == [("loose", None, b"y"), ("train/10/a", "10", b"x")]


def test_missing_paths_return_null_content_and_empty_listing(spark, tmp_path):
    paths_df = spark.createDataFrame([("gone",), (None,)], "file_path string")
    assert [
        row.content for row in with_file_content(paths_df, str(tmp_path)).collect()
    ] == [None, None]
    assert list_files(spark, str(tmp_path / "gone")).isEmpty()


def test_rerun_overwrites_output_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "job").mkdir()
    (tmp_path / "job" / "mine.txt").write_text("keep")
    for n_rows in (5, 2):
        JobOutput(spark, "job", str(tmp_path)).write_csv(
            "ids", spark.range(n_rows), {"id": "ID"}
        )
    assert read_csv_output(tmp_path / "job" / "ids").to_dict("list") == {"ID": [0, 1]}
    assert (tmp_path / "job" / "mine.txt").read_text() == "keep"


def test_step_is_finished_only_after_success_with_matching_settings(spark):
    output = JobOutput(spark, "job")
    assert output.folder.startswith(workspace.get_checkpoint_dir(spark))
    with output.step("fit", {"rounds": 1}):
        assert not output.is_finished("fit", {"rounds": 1})
    assert output.is_finished("fit", {"rounds": 1})
    assert not output.is_finished("fit", {"rounds": 2})
    with pytest.raises(InterruptedError), output.step("fit", {"rounds": 2}):
        raise InterruptedError
    assert not output.is_finished("fit", {"rounds": 1})


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(cluster_session)


def test_scratch_directory_is_deleted_on_exit(spark):
    with workspace.ScratchDirectory(spark, "test") as scratch:
        materialized_df = workspace.materialize(
            scratch.table("numbers", spark.range(3))
        )
    assert not storage.exists(spark, scratch.path("numbers"))
    assert materialized_df.count() == 3


def test_copy_files_skips_already_copied_files(spark, tmp_path):
    (tmp_path / "a").write_bytes(b"abc")
    manifest_df = spark.createDataFrame(
        [("a", "x/a"), ("gone", "x/b")], "source string, target string"
    )
    assert copy_files(manifest_df, str(tmp_path), f"{tmp_path}/out") == {
        "copied": 1,
        "missing": 1,
    }
    assert copy_files(manifest_df, str(tmp_path), f"{tmp_path}/out") == {
        "present": 1,
        "missing": 1,
    }
    assert (tmp_path / "out" / "x" / "a").read_bytes() == b"abc"


def encode_png(samples, colour_type, filter_type, *extra_chunks):
    padded = np.pad(samples, [(1, 0), (1, 0), (0, 0)])
    left, up, upper_left = neighbours = np.stack(
        [padded[1:, :-1], padded[:-1, 1:], padded[:-1, :-1]]
    )
    paeth = np.choose(
        np.abs(left + up - upper_left - neighbours).argmin(axis=0), neighbours
    )
    residuals = (samples - [0, left, up, (left + up) // 2, paeth][filter_type]).reshape(
        len(samples), -1
    )
    compressed = zlib.compress(
        np.insert(residuals, 0, filter_type, axis=1).astype(np.uint8)
    )
    header = struct.pack(
        ">II5B", samples.shape[1], len(samples), 8, colour_type, 0, 0, 0
    )
    chunks = [
        b"IHDR" + header,
        *extra_chunks,
        b"IDAT" + compressed[:9],
        b"IDAT" + compressed[9:],
        b"IEND",
    ]
    return png.SIGNATURE + b"".join(
        (len(c) - 4).to_bytes(4) + c + zlib.crc32(c).to_bytes(4) for c in chunks
    )


@pytest.mark.parametrize("method", range(5))
def test_decode_png_supports_all_scanline_filters(method):
    rng = np.random.default_rng(method)
    samples = rng.integers(0, 256, (5, 7, 4))
    palette = rng.integers(0, 256, (256, 3), np.uint8)
    rgb, grey = samples[..., :3], samples[..., :1]
    np.testing.assert_array_equal(png.decode_png(encode_png(rgb, 2, method)), rgb)
    np.testing.assert_array_equal(png.decode_png(encode_png(samples, 6, method)), rgb)
    np.testing.assert_array_equal(
        png.decode_png(encode_png(grey, 0, method)), grey.repeat(3, axis=2)
    )
    indexed = encode_png(grey, 3, method, b"PLTE" + palette.tobytes())
    np.testing.assert_array_equal(png.decode_png(indexed), palette[grey[..., 0]])
    assert all(
        png.decode_png(invalid) is None
        for invalid in (None, b"", png.SIGNATURE, indexed[:-30], b"text" * 9)
    )
