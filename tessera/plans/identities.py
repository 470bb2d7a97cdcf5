"""Rows that stand for one thing: the accounts of one person and the copies of one recording."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import group_by_links, star_links
from tessera.operators.near_copies import near_copy_links
from tessera.plans.catalog import IDENTITY_BAND, with_track_path
from tessera.plans.commerce import customer_segment


def customer_identities(customers: DataFrame, extracts: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer accounts that ever shared an email, directly or through others, as one person with a segment.

    Emails are compared in lower case without outer white space; those without '@' link nothing.
    ``person_id`` is the person's smallest account id, and orders of every status count."""
    email = F.lower(F.btrim("email", F.lit(" \t\r\n")))
    seen = customers.select("id", "email").union(extracts.select("id", "email")).select(F.col("id").alias("node"), email.alias("email")).distinct()
    people = (group_by_links(seen.select("node").distinct(), star_links(seen.where(F.contains("email", F.lit("@"))), "email"))
              .select(F.col("node").alias("customer_id"), F.col("root").alias("person_id")))
    placed = orders.select("id", "customer_id").distinct().groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    totals = (people.join(placed, "customer_id", "left").groupBy("person_id")
              .agg(F.count(F.lit(1)).alias("accounts"), F.coalesce(F.sum("orders"), F.lit(0)).alias("person_orders")))
    return people.join(totals, "person_id").select("customer_id", "person_id", "accounts", "person_orders",
                                                   customer_segment(F.col("person_orders")).alias("person_segment"))


def duplicate_recordings(tracks: DataFrame, band: float = IDENTITY_BAND) -> DataFrame:
    """Tracks with one path, or with equal key and tempo and audio that points in one direction, as one recording.

    ``recording_id`` is the smallest track id of the recording, and ``copies`` its number of tracks."""
    paths = with_track_path(tracks).select(F.col("id").alias("node"), "track_path")
    audio = tracks.select(F.col("id").alias("node"), "key", "tempo", F.col("audio").alias("vec"))
    links = star_links(paths, "track_path").union(near_copy_links(audio, ["key", "tempo"], band))
    recordings = group_by_links(tracks.select(F.col("id").alias("node")), links)
    copies = recordings.groupBy("root").agg(F.count(F.lit(1)).alias("copies"))
    return recordings.join(copies, "root").select(F.col("node").alias("id"), F.col("root").alias("recording_id"), "copies")
