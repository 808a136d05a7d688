"""Raw file scans: JSON arrays, JSON Lines and quoted multi-line CSV."""

from __future__ import annotations

import json
import os
import random
import tempfile

import pytest

from reelkit.plans import infobox as I
from reelkit.sources.files import scan_csv, scan_json_records


def test_json_array_keeps_order_and_exact_keys(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    records = [
        {"title": "A", "Release Date": "1990", "Release date": "1991", "Director": "X", "imdb_link": "tt0000001"},
        {"title": "B", "Productioncompany ": "S", "Director": ["Y", "Z"], "imdb_link": "tt0000002"},
        {"title": "C", "Budget": None},
    ]
    with open(os.path.join(folder, "films.json"), "w", encoding="utf-8") as f:
        json.dump(records, f)
    rows = scan_json_records(spark, folder).orderBy("rec_id").collect()
    assert [r["rec_id"] for r in rows] == [0, 1, 2]
    assert [json.loads(r["body"]) for r in rows] == records
    films = I.film_records(scan_json_records(spark, folder)).select("rec_id", "imdb_id").orderBy("rec_id").collect()
    assert [(r["rec_id"], r["imdb_id"]) for r in films] == [(0, "tt0000001"), (1, "tt0000002")]


def test_json_lines_keeps_bad_lines_for_quarantine(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = ['{"a": 1}', '{"a": 2', '', '{"b": [1, 2]}']
    with open(os.path.join(folder, "films.jsonl"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    df = scan_json_records(spark, folder, json_lines=True)
    assert df.count() == 3
    assert [r["body"] for r in I.quarantine_bad_records(df).collect()] == ['{"a": 2']
    ids = [r["rec_id"] for r in df.orderBy("rec_id").collect()]
    assert ids == sorted(ids) and len(set(ids)) == 3


def test_csv_quoted_fields_with_commas_quotes_and_line_breaks(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    text = 'id,overview,adult\n1,"plain",False\n2,"has, comma and ""quotes""\nand a second line",False\n3,,True\n'
    with open(os.path.join(folder, "catalog.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    rows = scan_csv(spark, folder).orderBy("src_line").collect()
    assert [r["id"] for r in rows] == ["1", "2", "3"]
    assert rows[1]["overview"] == 'has, comma and "quotes"\nand a second line'
    assert rows[2]["overview"] is None and rows[2]["adult"] == "True"
    assert all(isinstance(r["id"], str) for r in rows)


def test_jdbc_rows_carry_nested_values_as_json(spark):
    from reelkit.sources.sinks import _jdbc_ready
    df = spark.createDataFrame([(1, ["a", "b"], {"k": "v"})], "id long, arr array<string>, m map<string,string>")
    row = _jdbc_ready(df).collect()[0]
    assert row["id"] == 1 and row["arr"] == '["a","b"]' and row["m"] == '{"k":"v"}'


def test_output_folders_follow_the_session(spark):
    from reelkit.sources.locations import OUTPUT_CONF, output_root, run_folder
    before = spark.conf.get(OUTPUT_CONF, None)
    try:
        spark.conf.set(OUTPUT_CONF, "/shared/out/")
        assert output_root(spark) == "/shared/out"
        a, b = run_folder(spark, "job"), run_folder(spark, "job")
        assert a.startswith("/shared/out/job/run-") and a != b
    finally:
        if before is None:
            spark.conf.unset(OUTPUT_CONF)
        else:
            spark.conf.set(OUTPUT_CONF, before)
    assert output_root(spark).endswith("/reelkit")


def test_json_files_are_numbered_across_and_damaged_ones_are_kept(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    texts = {"a.json": '[{"x": 1}, {"x": 2}]', "b.json": '[{"x": 3}, {"x": 4}]', "c.json": '[{"x": 5}, {"x": '}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write(text)
    rows = scan_json_records(spark, folder).orderBy("rec_id").collect()
    assert [json.loads(r["body"])["x"] for r in rows[:4]] == [1, 2, 3, 4]
    assert len({r["rec_id"] for r in rows}) == 5
    assert [r["body"] for r in I.quarantine_bad_records(scan_json_records(spark, folder)).collect()] == [texts["c.json"]]


def _folder(texts):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


def test_json_array_is_cut_at_any_byte(spark):
    # Braces, quotes and backslashes in texts, and nested objects, must not mislead a task that starts among them.
    r = random.Random(3)
    marks = ['{"', '"}', "}, {", "\\", '\\"', "]", "\u00e9\u4e2d", "x" * 40, "\n"]
    records = [{"n": i, "t": "".join(r.choice(marks) for _ in range(r.randint(0, 9))), "o": {"a": [{"b": "}"}] * r.randint(0, 3)}} for i in range(900)]
    files = {f"{k}.json": json.dumps(records[k * 300 : k * 300 + 300], indent=k or None, ensure_ascii=k == 1) for k in range(3)}
    sizes = {"spark.sql.files.maxPartitionBytes": "1777", "spark.sql.files.openCostInBytes": "0"}
    try:
        for k, v in sizes.items():
            spark.conf.set(k, v)
        folder = _folder(files | {"empty.json": "[]\n"})
        assert spark.read.text(folder, lineSep="}").rdd.getNumPartitions() > 50
        rows = scan_json_records(spark, folder).orderBy("rec_id").collect()
    finally:
        for k in sizes:
            spark.conf.unset(k)
    assert [json.loads(x["body"]) for x in rows] == records
    assert len({x["rec_id"] for x in rows}) == 900


def test_damaged_json_is_set_aside_and_the_rest_kept(spark):
    texts = {"a.json": "", "b.json": '[{"x": 1}, {"x": "}', "c.json": '{"x": 1}', "d.json": '[{"x": 1}]}', "e.json": '[{"x": 1} {"x": 2}, {"x": 3}]', "f.json": '[{"x": 4}]'}
    rows = scan_json_records(spark, _folder(texts))
    bad = I.quarantine_bad_records(rows).collect()
    assert {os.path.basename(x["src_file"]): x["body"] for x in bad if x["src_file"][-6] in "abd"} == {k: texts[k] for k in ("a.json", "b.json", "d.json")}
    assert {x["src_file"][-6] for x in bad} == set("abde")
    assert sorted(json.loads(x["body"])["x"] for x in I.valid_records(rows).collect()) == [1, 1, 3, 4]


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_columns_are_found_by_name_and_rows_in_source_order(spark, multi_line):
    first = "id,t\n" + "".join(f"{i},a{i}\n" for i in range(50))
    second = "t,more,id\n" + "".join(f" b{i} ,,{i}\n" for i in range(50, 900)) + '"",x,900\n'
    folder = _folder({"a.csv": first, "b.csv": second})
    rows = scan_csv(spark, folder, {"id": "bigint", "t": "string"}, multi_line=multi_line).orderBy("src_line").collect()
    assert [x["id"] for x in rows] == list(range(901))
    assert [rows[i]["t"] for i in (0, 50, 900)] == ["a0", " b50 ", ""]


@pytest.mark.parametrize("texts,columns", [
    ({"a.csv": "id,t\n1,x\n", "b.csv": ""}, None),
    ({"a.csv": "id,t\n1,x\n", "b.csv": "id,t\n2,y"}, None),
    ({"a.csv": "id,t\n1,x\n", "b.csv": "id\n2\n"}, None),
    ({"a.csv": "id,t\n1,x\n2\n"}, {"id": "bigint"}),
    ({"a.csv": 'id,t\n1,"x\n2,y\n'}, None),
    ({"a.csv": "id,t\none,x\n"}, {"id": "bigint", "t": "string"}),
    ({"a.csv": "id,t\n1,x\n"}, {"id": "bigint", "u": "string"}),
])
def test_damaged_csv_fails(spark, texts, columns):
    with pytest.raises(Exception):
        scan_csv(spark, _folder(texts), columns).collect()
