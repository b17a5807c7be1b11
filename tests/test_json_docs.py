"""JSON person texts: validity, quarantine reasons, typed columns and the latest-version merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sparkmart.plans.loading import latest_by_key, merge_latest, person_columns
from sparkmart.sources.json_docs import parse_documents, valid_documents

# Invented person records for the tests; none of them describes a real person.
TEXTS = [
    (1, '\n{"id":1,"first_name":"Ana","email":"a@example.org","street_number":" 7 ","city":"Trollhättan"}'),
    (2, '{"id":2,"First_Name":"Bo","email":null,"street_number":"12B","phone":"+1 555"}'),
    (3, '{"id":3,"first_name":"Cy","first_name":"Cy2"}'),
    (4, '{"id":4,"first_name":"Di"'),
    (5, '[1, 2, 3]'),
    (6, '  {"id":1,"first_name":"Ana","email":"new@example.org","street_number":"n/a"}  '),
    (7, '{"id":7,"street_number":"","city":"L\\u2019vovskiy","bio":"long text"}'),
    (8, '{"first_name":"NoId"}'),
    (9, '{"id":9} trailing'),
    (10, '{"id":10}{"id":11}'),
    (11, '{"id":12,"nested":{"k":1,"k":2}}'),
    (12, '   '),
]


def _persons(spark):
    rows = [(i, dt.datetime(2018, 1, 1) + dt.timedelta(days=i), t) for i, t in TEXTS]
    return spark.createDataFrame(rows, "load_id bigint, loaded_at timestamp_ntz, raw string")


def test_reasons_for_malformed_texts(spark):
    got = {r["load_id"]: r["reason"] for r in parse_documents(_persons(spark)).collect()}
    assert got[3] == "repeated key"
    assert got[4] == "malformed JSON"
    assert got[5] == "not a JSON object"
    assert got[9] == "text after the JSON value"
    assert got[10] in ("text after the JSON value", "malformed JSON")
    assert got[11] == "repeated key"
    assert got[12] == "empty text"
    assert all(got[i] is None for i in (1, 2, 6, 7, 8))


def test_typed_columns_follow_exact_keys(spark):
    docs = valid_documents(_persons(spark))
    rows = {r["load_id"]: r for r in person_columns(docs, ["load_id"]).collect()}
    assert rows[1]["first_name"] == "Ana" and rows[1]["street_number"] == 7
    assert rows[1]["city"] == "Trollhättan"
    assert rows[2]["first_name"] is None and rows[2]["email"] is None
    assert rows[2]["street_number"] is None and rows[2]["phone_number"] == "+1 555"
    assert rows[7]["city"] == "L’vovskiy" and rows[7]["street_number"] is None
    assert rows[8]["id"] is None


def test_latest_version_per_id_in_any_merge_order(spark):
    docs = valid_documents(_persons(spark))
    rows = person_columns(docs, ["load_id", "loaded_at"]).where(F.col("id").isNotNull())
    once = {r["id"]: r["load_id"] for r in
            latest_by_key(rows, "id", ["loaded_at", "load_id"]).collect()}
    assert once == {1: 6, 2: 2, 7: 7}
    late, early = rows.where("load_id >= 6"), rows.where("load_id < 6")
    stepwise = merge_latest(latest_by_key(late, "id", ["loaded_at", "load_id"]), early, "id",
                            ["loaded_at", "load_id"])
    assert {r["id"]: r["load_id"] for r in stepwise.collect()} == once



def test_person_versions_list_changed_fields(spark, scratch):
    from sparkmart.plans import loading

    _persons(spark).write.parquet(f"{scratch}/person_json.parquet")
    got = {(r["id"], r["version"]): (r["load_id"], sorted(r["changed_fields"]))
           for r in loading.person_versions(spark, scratch).collect()}
    assert got == {(1, 1): (1, []), (1, 2): (6, ["city", "email", "street_number"]),
                   (2, 1): (2, []), (7, 1): (7, [])}


def test_json_files_whole_and_as_lines(spark, scratch):
    import os

    from sparkmart.sources.json_docs import read_json_texts

    # Made-up person documents written as files for the test.
    os.makedirs(f"{scratch}/docs/a")
    with open(f"{scratch}/docs/a/one.json", "w") as f:
        f.write('\n{\n  "id": 1,\n  "city": "Trollhättan"\n}\n')
    with open(f"{scratch}/docs/a/bad.json", "w") as f:
        f.write('{"id": 2, "id": 3}')
    whole = parse_documents(read_json_texts(spark, f"{scratch}/docs"))
    got = {r["file_path"].rsplit("/", 1)[1]: r["reason"] for r in whole.collect()}
    assert got == {"one.json": None, "bad.json": "repeated key"}
    with open(f"{scratch}/lines.jsonl", "w") as f:
        f.write('{"id": 1}\n{"id": 2}\n[3]\n')
    lines = parse_documents(read_json_texts(spark, f"{scratch}/lines.jsonl", glob="*.jsonl",
                                            whole_files=False))
    assert sorted((r["reason"] or "") for r in lines.collect()) == ["", "", "not a JSON object"]
