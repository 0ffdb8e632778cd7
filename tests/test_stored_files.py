"""Text files become numbered lines, and slices come from the files themselves."""

from __future__ import annotations

from pathlib import Path

from tallyloom.plans import text, workforce
from tests.fixtures import DEPT, STAFF


def store(folder: str, contents: dict[str, bytes]) -> str:
    for name, data in contents.items():
        target = Path(folder) / name
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(data)
    return folder


def test_word_count_of_text_files(spark, scratch_dir):
    folder = store(f"{scratch_dir}/in", {"a.txt": b"vo vo, x\nvo", "b/c.txt": b"x\n\n"})
    patterns = store(f"{scratch_dir}/skip", {"skip.txt": b",\n\n,\n"}) + "/skip.txt"
    counts, total = text.count_words_of_files(spark, folder, patterns, f"{scratch_dir}/out")
    assert {r["word"]: r["n"] for r in counts.collect()} == {"vo": 3, "x": 2}
    assert total == 5
    written = spark.read.text(f"{scratch_dir}/out").collect()
    assert sorted(r["value"] for r in written) == ["vo\t3", "x\t2"]


def test_workforce_reports_of_text_files(spark, scratch_dir):
    staff = store(f"{scratch_dir}/staff", {"f.csv": "\n".join(STAFF).encode()})
    dept = store(f"{scratch_dir}/dept", {"d.csv": "\n".join(DEPT).encode()})
    got = workforce.reports_of_files(spark, staff, dept, f"{scratch_dir}/out").collect()
    totals = {r["line"] for r in got if r["report"] == "dept_salary_total_report"}
    assert totals == {"LAB\t1951", "SHOP\t1304"}
    names = {r["line"] for r in got if r["report"] == "name_prefix_dept_report"}
    written = spark.read.text(f"{scratch_dir}/out/name_prefix_dept_report").collect()
    assert names and {r["value"] for r in written} == names
    assert len({r["report"] for r in got}) == 5
