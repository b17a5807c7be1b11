"""Role inheritance, effective privileges and share contents from grant rows.

Grants form a small graph, but the closure is computed with DataFrame joins, so it runs unchanged
on any number of roles. Paths double with each round, so the rounds grow with the logarithm of the
longest chain. Each pair keeps its shortest chain length, which makes cycles terminate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.session import cut_lineage


def live_grants(grants: DataFrame) -> DataFrame:
    """Grants still standing, each recorded once."""
    return grants.where(F.col("deleted_on").isNull()).drop("created_on").distinct()


def role_edges(grants: DataFrame) -> DataFrame:
    """(role, inherited_role) for every live grant of a role to a role."""
    return (live_grants(grants)
            .where((F.col("granted_on") == "ROLE") & (F.col("granted_to") == "ROLE"))
            .select(F.col("grantee_name").alias("role"), F.col("name").alias("inherited_role"))
            .distinct())


def closure(edges: DataFrame) -> DataFrame:
    """Transitive closure of (role, inherited_role) edges with the shortest depth.

    Each round joins the pairs with themselves, so the chains covered double in length.
    """
    reach, known = cut_lineage(edges.distinct().withColumn("depth", F.lit(1))), None
    while True:
        size = tuple(reach.agg(F.count("*"), F.sum("depth")).first())
        if size == known:  # no pair is new and none became shorter
            return reach
        known = size
        ahead = reach.select(F.col("role").alias("mid"), F.col("inherited_role").alias("next"),
                             F.col("depth").alias("more"))
        longer = reach.join(ahead, F.col("inherited_role") == F.col("mid")).select(
            "role", F.col("next").alias("inherited_role"), (F.col("depth") + F.col("more")).alias("depth"))
        reach = cut_lineage(reach.unionByName(longer).groupBy("role", "inherited_role").agg(
            F.min("depth").alias("depth")))


def role_hierarchy(grants: DataFrame) -> DataFrame:
    """Every role each role inherits through live grants, with the shortest chain length."""
    return closure(role_edges(grants))


def direct_privileges(grants: DataFrame) -> DataFrame:
    """Privileges granted straight to roles (object grants, not role grants)."""
    return (live_grants(grants)
            .where((F.col("granted_to") == "ROLE") & (F.col("granted_on") != "ROLE"))
            .select(F.col("grantee_name").alias("role"), "privilege",
                    F.col("granted_on").alias("object_type"),
                    F.col("table_catalog").alias("object_catalog"),
                    F.col("table_schema").alias("object_schema"),
                    F.col("name").alias("object_name")))


def effective_privileges(grants: DataFrame) -> DataFrame:
    """Every privilege each role holds, directly or through inherited roles."""
    own = direct_privileges(grants)
    inherited = (role_hierarchy(grants)
                 .join(own.withColumnRenamed("role", "inherited_role"), "inherited_role")
                 .drop("inherited_role", "depth"))
    return own.unionByName(inherited).distinct()


def share_tables(grants: DataFrame) -> DataFrame:
    """Tables each share exposes: granted directly, or through a database role it holds."""
    live = live_grants(grants)
    direct = (live.where((F.col("granted_to") == "SHARE") & (F.col("granted_on") == "TABLE")
                         & (F.col("privilege") == "SELECT"))
              .select(F.col("grantee_name").alias("share_name"), "table_catalog",
                      "table_schema", F.col("name").alias("table_name"),
                      F.lit("DIRECT").alias("via")))
    holds = (live.where((F.col("granted_to") == "SHARE")
                        & (F.col("granted_on") == "DATABASE_ROLE"))
             .select(F.col("grantee_name").alias("share_name"), F.col("name").alias("via")))
    role_tables = (live.where((F.col("granted_to") == "DATABASE_ROLE")
                              & (F.col("granted_on") == "TABLE")
                              & (F.col("privilege") == "SELECT"))
                   .select(F.col("grantee_name").alias("via"), "table_catalog", "table_schema",
                           F.col("name").alias("table_name")))
    through = holds.join(role_tables, "via").select(
        "share_name", "table_catalog", "table_schema", "table_name", "via")
    return direct.unionByName(through).distinct()
