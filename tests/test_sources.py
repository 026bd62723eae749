"""File readers on small files that the tests write themselves."""

import json

import pytest

from quarry.sources import landed


def test_manifest_reads_all_parts_and_fails_on_a_missing_one(spark, tmp_path):
    parts = tmp_path / "parts"
    parts.mkdir()
    (parts / "a.json").write_text(json.dumps({"course": "c1", "documents": [{"question": "q1", "text": "t1"}]}) + "\n")
    (parts / "b.json").write_text(json.dumps([{"course": "c2", "documents": []}, {"course": None, "documents": [
        {"question": "q2", "text": None}, {"question": "q3", "text": "t3"}]}]))
    manifest = tmp_path / "manifest.json"
    manifest.write_text("\n".join(json.dumps({"path": p}) for p in ["parts/a.json", "parts/b.json"]) + "\n")
    flat = landed.flatten_documents(landed.read_manifest_json(spark, str(manifest)))
    got = sorted((r["course"] or "", r["question"], r["text"] or "") for r in flat.collect())
    assert got == [("", "q2", ""), ("", "q3", "t3"), ("c1", "q1", "t1")]
    manifest.write_text(json.dumps({"path": "parts/a.json"}) + "\n" + json.dumps({"path": "parts/gone.json"}) + "\n")
    with pytest.raises(FileNotFoundError, match="gone.json"):
        landed.read_manifest_json(spark, str(manifest))


def test_text_folder_keeps_whole_files_and_filters_suffix(spark, tmp_path):
    (tmp_path / "faq").mkdir()
    (tmp_path / "faq" / "one.txt").write_text("line 1\nline 2\n")
    (tmp_path / "faq" / "skip.md").write_text("not a text file")
    (tmp_path / "top.txt").write_text("top")
    (tmp_path / "empty.txt").write_text("")
    rows = {r["path"]: r for r in landed.read_text_folder(spark, str(tmp_path), ".txt").collect()}
    assert set(rows) == {"faq/one.txt", "top.txt"}
    assert rows["faq/one.txt"]["content"] == "line 1\nline 2\n"
    assert rows["faq/one.txt"]["source"] == "faq"
    assert rows["top.txt"]["source"] is None


@pytest.mark.parametrize("folder", ["my notes", "a+b", "50% off", "été"])
def test_folder_names_with_special_characters(spark, tmp_path, folder):
    root = tmp_path / "all files" / "x"
    (root / folder).mkdir(parents=True)
    (root / folder / "one two.md").write_text("text")
    (row,) = landed.read_text_folder(spark, str(root), ".md").collect()
    assert (row["path"], row["source"]) == (f"{folder}/one two.md", folder)
    assert landed.read_markdown_tree(spark, str(root)).first()["path"] == f"{folder}/one two.md"


def test_markdown_front_matter(spark, tmp_path):
    (tmp_path / "a.md").write_text("---\ntitle: First: part\ntags: x\ntitle: Last\n---\n# Body\ntext\n")
    (tmp_path / "b.md").write_text("# No front matter\n---\nx: y\n")
    rows = {r["path"]: r for r in landed.read_markdown_tree(spark, str(tmp_path)).collect()}
    assert rows["a.md"]["meta"] == {"title": "Last", "tags": "x"}
    assert rows["a.md"]["content"] == "# Body\ntext\n"
    assert rows["b.md"]["meta"] == {}
    assert rows["b.md"]["content"] == "# No front matter\n---\nx: y\n"


def test_problem_csv_with_quoted_multiline_cells(spark, tmp_path):
    (tmp_path / "p.csv").write_text(
        'problem_id,problem_text,answer\n1,"Line one\nline ""two""",12\n2,"a, b",\"135, 346\"\n'
    )
    rows = sorted(map(tuple, landed.read_problem_csv(spark, str(tmp_path / "p.csv")).collect()))
    assert rows == [(1, 'Line one\nline "two"', "12"), (2, "a, b", "135, 346")]


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    sc = spark.sparkContext
    most = 4 * sc.defaultParallelism
    for n in range(most + 40):
        (tmp_path / "notes" / f"n{n}").mkdir(parents=True)
        (tmp_path / "notes" / f"n{n}" / "a.txt").write_text("text")
    sc.setJobGroup("listing", "")
    rows = landed.read_text_folder(spark, str(tmp_path), ".txt")
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(s.numTasks for s in stages) <= most
    assert rows.count() == most + 40
