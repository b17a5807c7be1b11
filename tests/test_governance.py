"""Masking by role and tag, role closure with cycles, privileges and shares."""

from __future__ import annotations

import datetime as dt

from sparkmart.functions import PRIVILEGED_ROLES, mask, mask_tagged, tag
from sparkmart.operators import governance
from sparkmart.operators.governance import effective_privileges, role_hierarchy, share_tables

GRANT_COLS = ("created_on timestamp_ntz, privilege string, granted_on string, name string, "
              "table_catalog string, table_schema string, granted_to string, grantee_name string, "
              "grant_option boolean, granted_by string, deleted_on timestamp_ntz")
NOW = dt.datetime(2018, 1, 1)


def _g(priv, on, name, to, grantee, cat=None, sch=None, deleted=None):
    return (NOW, priv, on, name, cat, sch, to, grantee, False, "SECURITYADMIN", deleted)


def _grants(spark):
    # Made-up grant rows for the tests: invented roles, shares and tables.
    rows = [
        _g("USAGE", "ROLE", "ANALYST", "ROLE", "DEVELOPER"),
        _g("USAGE", "ROLE", "DEVELOPER", "ROLE", "SYSADMIN"),
        _g("USAGE", "ROLE", "SYSADMIN", "ROLE", "ANALYST", deleted=NOW),
        _g("USAGE", "ROLE", "X", "ROLE", "Y"), _g("USAGE", "ROLE", "Y", "ROLE", "X"),
        _g("SELECT", "TABLE", "TRIPS", "ROLE", "ANALYST", "DB", "PUBLIC"),
        _g("SELECT", "TABLE", "TRIPS", "ROLE", "ANALYST", "DB", "PUBLIC"),
        _g("ALL", "DATABASE", "DB", "ROLE", "DEVELOPER"),
        _g("SELECT", "TABLE", "DOCS", "SHARE", "S1", "DB", "PUBLIC"),
        _g("USAGE", "DATABASE_ROLE", "DB.READER", "SHARE", "S1"),
        _g("SELECT", "TABLE", "FACTS", "DATABASE_ROLE", "DB.READER", "DB", "PUBLIC"),
    ]
    return spark.createDataFrame(rows, GRANT_COLS)


def test_hierarchy_depths_and_cycles(spark):
    got = {(r[0], r[1]): r[2] for r in role_hierarchy(_grants(spark)).collect()}
    assert got == {("DEVELOPER", "ANALYST"): 1, ("SYSADMIN", "DEVELOPER"): 1,
                   ("SYSADMIN", "ANALYST"): 2, ("Y", "X"): 1, ("X", "Y"): 1,
                   ("X", "X"): 2, ("Y", "Y"): 2}


def test_effective_privileges_inherit_and_keep_all(spark):
    got = {(r["role"], r["privilege"], r["object_name"])
           for r in effective_privileges(_grants(spark)).collect()}
    assert got == {("ANALYST", "SELECT", "TRIPS"), ("DEVELOPER", "SELECT", "TRIPS"),
                   ("DEVELOPER", "ALL", "DB"), ("SYSADMIN", "SELECT", "TRIPS"),
                   ("SYSADMIN", "ALL", "DB")}


def test_share_tables_direct_and_through_database_role(spark):
    got = {(r["share_name"], r["table_name"], r["via"])
           for r in share_tables(_grants(spark)).collect()}
    assert got == {("S1", "DOCS", "DIRECT"), ("S1", "FACTS", "DB.READER")}


def test_role_matrix_and_tag_binding(spark):
    df = spark.createDataFrame([(1990, 1, "x"), (None, None, "y")],
                               "birth_year bigint, gender bigint, name string")
    for role in ("ANALYST", "sysadmin", "SECURITYADMIN", "ACCOUNTADMIN"):
        assert mask(df, ["birth_year", "gender"], role).collect() == df.collect()
    for role in ("DEVELOPER", "PUBLIC", ""):
        rows = mask(df, ["birth_year", "gender"], role).collect()
        assert [(r[0], r[1], r[2]) for r in rows] == [(0, 0, "x"), (0, 0, "y")]
    tagged = tag(tag(df, "birth_year", "security_level", "pii"), "gender", "security_level", "x")
    by_tag = mask_tagged(tagged, {"security_level": PRIVILEGED_ROLES}, "DEVELOPER")
    assert by_tag.collect() == mask(df, ["birth_year", "gender"], "DEVELOPER").collect()
    direct = mask_tagged(tagged, {"security_level": PRIVILEGED_ROLES}, "DEVELOPER",
                         direct={"gender": ("DEVELOPER",)})
    assert [(r[0], r[1]) for r in direct.collect()] == [(0, 1), (0, None)]


def test_tags_survive_parquet_and_aliases(spark, scratch):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1990, 2, "x")], "birth_year bigint, gender bigint, name string")
    tagged = tag(df, "birth_year", "security_level", "pii")
    tagged.write.parquet(f"{scratch}/t")
    back = spark.read.parquet(f"{scratch}/t").select("birth_year", F.col("gender"), "name")
    masked = mask_tagged(back, {"security_level": PRIVILEGED_ROLES}, "DEVELOPER")
    assert tuple(masked.first()) == (0, 2, "x")
    derived = back.withColumn("birth_year", F.col("birth_year") + 0)
    assert tuple(mask_tagged(derived, {"security_level": PRIVILEGED_ROLES}, "DEVELOPER")
                 .first()) == (1990, 2, "x")


def test_long_chains_and_cycles_take_few_rounds(spark, monkeypatch):
    edges = [(i, i + 1) for i in range(100)] + [(60, 20), (5, 90), (90, 5), (7, 7)]
    want = {}
    for start in range(101):
        found, depth = {b for a, b in edges if a == start}, 1
        while found:
            want.update({(start, b): depth for b in found})
            found = {b for a, b in edges if a in found} - {b for a, b in want if a == start}
            depth += 1
    rounds = []
    cut = governance.cut_lineage
    monkeypatch.setattr(governance, "cut_lineage", lambda df: rounds.append(1) or cut(df))
    got = governance.closure(spark.createDataFrame(
        [(f"R{a}", f"R{b}") for a, b in edges * 2], "role string, inherited_role string"))
    assert {(int(r[0][1:]), int(r[1][1:])): r[2] for r in got.collect()} == want
    assert len(rounds) <= 9
