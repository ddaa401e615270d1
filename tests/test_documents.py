"""Whole post files are read by tasks, without a list of them in the driver."""

from feedlens.sources.documents import read_post_documents_by_line, read_post_files


def test_many_small_files_are_read_whole(spark, tmp_path):
    expected = {k: f'{{\n  "n": {k},\n  "text": "é"\n}}' for k in range(-3, 600)}
    for k, text in expected.items():
        (tmp_path / str(k % 7)).mkdir(exist_ok=True)
        (tmp_path / str(k % 7) / f"{k}.json").write_text(text, encoding="utf-8")
    for left_out in ("0/_SUCCESS", "1/.5.json.crc"):
        (tmp_path / left_out).write_text("x")
    (tmp_path / "2" / "900.json").touch()
    docs = read_post_documents_by_line(spark, str(tmp_path))
    assert {r.line_id: r.value for r in docs.collect()} == expected and docs.count() == len(expected)
    # Neither the driver's list of files nor the number of tasks grows with the files.
    assert docs.inputFiles() == []
    assert docs.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_patterns_single_files_and_lines(spark, tmp_path):
    (tmp_path / "a.json").write_text("{\n}")
    for path in (f"{tmp_path}/*.json", f"{tmp_path}/a.json", str(tmp_path)):
        found = read_post_files(spark, path).collect()
        assert [(r.path.rsplit("/", 1)[1], r.value) for r in found] == [("a.json", "{\n}")]
    assert sorted(r.value for r in read_post_files(spark, str(tmp_path), multiline=False).collect()) == ["{", "}"]
