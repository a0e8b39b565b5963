"""Folders of mixed files, written by the test."""

from __future__ import annotations

from tessera.sources.files import load_images, pack_folders


def test_only_text_files_are_packed_byte_for_byte(spark, tmp_path):
    files = {"a/readme": "é\r\n line\n".encode(), "a/b.txt": b"\xff\xfe", "a/Z.png": b"plain text", "a/zero": b"a\0b", "a/none": b"",
             "b c/x.bin": b"\x80"}
    for name, content in files.items():
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content)
    got = {r.folder: r for r in pack_folders(spark, str(tmp_path)).collect()}
    assert got["a"].file_index == ["Z.png", "b.txt", "none", "readme", "zero"] and got["a"].text_files == 3
    line = "-" * 25
    assert got["a"].packed == (f"----- File: Z.png -----\nplain text\n{line}\n----- File: none -----\n\n{line}\n"
                               f"----- File: readme -----\né\r\n line\n\n{line}\n")
    assert tuple(got["b c"]) == ("b c", ["x.bin"], 0, "")


def test_images_are_told_by_their_leading_bytes(spark, tmp_path):
    for name, content in {"a.txt": b"\x89PNG\r\n\x1a\n...", "b.png": b"GIF89a", "c.png": b"\xff\xd8\xff.", "d.png": b""}.items():
        (tmp_path / name).write_bytes(content)
    assert {(r.path.split("/")[-1], r.kind) for r in load_images(spark, str(tmp_path)).collect()} == {("a.txt", "png"), ("c.png", "jpeg")}


def test_empty_files_are_listed_as_spark_lists_the_rest(spark, tmp_path):
    for folder in ("a b+c%41", "_old"):
        (tmp_path / folder).mkdir()
        for name, text in (("x+%20 é", ""), ("y %", "text"), ("_z", "")):
            (tmp_path / folder / name).write_text(text)
    got = pack_folders(spark, str(tmp_path)).collect()
    assert [(r.folder, r.file_index, r.text_files) for r in got] == [("a b+c%41", ["x+%20 é", "y %"], 2)]
