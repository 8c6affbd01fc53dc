"""Detection of duplicate contacts, which inflate funnel counts and cause repeated SMS sends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.operators.components import connected_components
from leadlake.operators.joins import join_skewed
from leadlake.params import REPORT_TIME
from leadlake.session import stage
from leadlake.warehouse import Warehouse

MIN_PHONE_LENGTH = 10


def duplicate_contact_groups(warehouse: Warehouse) -> DataFrame:
    """Group contacts that share a phone or an email, directly or transitively.

    Each group's id is its smallest ``contact_id``. To avoid pairwise comparison of contacts,
    the graph's nodes are the phones and emails themselves, so a placeholder number shared by
    a third of all contacts is a single node.
    """
    phone = F.when(F.length("phone") >= MIN_PHONE_LENGTH, F.concat(F.lit("p"), "phone"))
    email = F.when(F.col("email").contains("@"), F.concat(F.lit("e"), "email"))
    match_keys = warehouse.contacts.select(
        "contact_id", phone.alias("phone"), email.alias("email")
    )

    members = match_keys.select(
        "contact_id", F.coalesce("email", "phone").alias("node")
    ).dropna()
    labelled = join_skewed(
        members, _label_components(match_keys), "node", ["contact_id"], "left"
    )
    component = F.coalesce("component", "node").alias("component")
    members = stage(labelled.select("contact_id", component)).rows
    groups = (
        members.groupBy("component")
        .agg(F.min("contact_id").alias("group_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    return join_skewed(members, stage(groups), "component", ["contact_id"]).drop(
        "component"
    )


def _label_components(match_keys: DataFrame) -> DataFrame:
    """Label each linked phone and email with its connected component; omit unlinked ones.

    Each email is first mapped to the smallest phone that it occurs with. Only emails with several
    phones then produce edges, so connected components runs on a small fraction of the data.
    """
    pairs = match_keys.dropna()
    min_phone = F.min("phone")
    has_multiple_phones = F.min("phone") != F.max("phone")
    email_nodes = pairs.groupBy("email").agg(
        min_phone.alias("node"), has_multiple_phones.alias("bridges")
    )
    email_nodes = stage(email_nodes).rows
    edges = join_skewed(
        pairs, stage(email_nodes.filter(F.col("bridges"))), "email", ["contact_id"]
    )
    phone_components = connected_components(
        edges.select("phone", "node").toDF("a", "b")
    )
    email_components = join_skewed(
        email_nodes, phone_components, "node", ["email"], "left"
    )
    return phone_components.rows.union(
        email_components.select("email", F.coalesce("component", "node"))
    )


def run_duplicate_contact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate contacts by shared phone or email."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return duplicate_contact_groups(warehouse)
