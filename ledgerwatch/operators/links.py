"""Member accounts tied together by how their transactions were identified."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..tables import saved
from .components import components


def member_links(current_ledger: DataFrame, identifications: DataFrame) -> DataFrame:
    """Rows (a, b), once each: members of which one was identified in a transaction booked to the other."""
    booked = current_ledger.select(F.col("id").alias("transaction_id"), F.col("member_id").alias("booked_to"))
    named = identifications.join(booked, "transaction_id").where(F.col("member_id") != F.col("booked_to"))
    return named.select(F.greatest("member_id", "booked_to").alias("a"), F.least("member_id", "booked_to").alias("b")).distinct()


def linked_member_groups(current_ledger: DataFrame, identifications: DataFrame) -> DataFrame:
    """Per linked member: its group, the group's size, and the members it is linked to directly.

    A group is all members reachable from one another over any number of
    links, named by its smallest member.  A transaction without a ledger row
    links nobody.
    """
    links = saved(member_links(current_ledger, identifications))
    members = saved(components(links).select(F.col("node").alias("member_id"), F.col("component").alias("group_id")))
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_members"))
    partners = links.select(F.explode(F.array("a", "b")).alias("member_id")).groupBy("member_id").agg(F.count("*").alias("direct_links"))
    return members.join(sizes, "group_id").join(partners, "member_id").select("member_id", "group_id", "group_members", "direct_links")
