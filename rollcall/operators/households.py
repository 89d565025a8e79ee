"""Households: students linked by shared family e-mail addresses.

Every student id is linked to the usable, normalized parent e-mails of its
live students rows and the e-mails of its live contacts.  Addresses shared
by more than ``max_ids`` students (agencies, shelters, district mailboxes)
do not link anyone.  A household is a connected component of this graph,
named by its smallest id.

Each address links its ids to the smallest of them, and the components of
those links are found in a number of rounds that grows with the logarithm of
the longest chain of shared addresses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import normalize_email, usable_email
from rollcall.operators.components import components

# Addresses shared by more students than this are not family addresses.
MAX_IDS_PER_ADDRESS = 50


def address_links(students: DataFrame, contacts: DataFrame) -> DataFrame:
    """Distinct (id, email) links of student ids to usable normalized addresses."""
    ids = students.select("id").distinct()
    parent = (students.where(F.col("del") == 0)
              .select("id", normalize_email("pem").alias("email")))
    family = (contacts.where(F.col("del") == 0)
              .select(F.col("pid").alias("id"), normalize_email("em").alias("email"))
              .join(ids, "id", "left_semi"))
    return parent.unionByName(family).where(usable_email("email")).distinct()


def family_links(links: DataFrame, max_ids: int = MAX_IDS_PER_ADDRESS) -> DataFrame:
    """Links through addresses shared by at most ``max_ids`` distinct ids."""
    agencies = (links.groupBy("email").agg(F.count(F.lit(1)).alias("_ids"))
                .where(F.col("_ids") > max_ids).select("email"))
    return links.join(agencies, "email", "left_anti")


def connected_labels(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, label): the smallest id connected to each id through ``edges`` (id, email)."""
    hubs = edges.groupBy("email").agg(F.min("id").alias("_hub"))
    found = components(edges.join(hubs, "email").select("id", "_hub"))
    return (ids.join(found, F.col("id") == F.col("node"), "left")
            .select("id", F.coalesce("component", "id").alias("label")))


def household_groups(students: DataFrame, contacts: DataFrame,
                     max_ids: int = MAX_IDS_PER_ADDRESS) -> DataFrame:
    """(id, household_id, household_size) for every distinct student id."""
    ids = students.select("id").distinct()
    edges = family_links(address_links(students, contacts), max_ids)
    labels = connected_labels(ids, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("household_size"))
    return (labels.join(sizes, "label")
            .select("id", F.col("label").alias("household_id"), "household_size"))


def household_recipients(households: DataFrame, reported_ids: DataFrame,
                         recipients: DataFrame) -> DataFrame:
    """(household_id, email, student_ids) for households with a reported student.

    Addresses come from the recipient list (contact and parent e-mails) of
    the reported students, normalized and usable only.
    """
    reported = reported_ids.select("id").distinct()
    rows = recipients.join(reported, "id", "left_semi")
    addresses = (rows.select("id", F.explode(F.array(normalize_email("em"), normalize_email("pem")))
                             .alias("email"))
                 .where(usable_email("email")).distinct())
    return (addresses.join(households.select("id", "household_id"), "id")
            .groupBy("household_id", "email")
            .agg(F.array_sort(F.collect_set("id")).alias("student_ids")))


def recipients_by_language(recipients: DataFrame, choices: DataFrame, templates: DataFrame) -> DataFrame:
    """(household_id, template_key, lang, email, student_ids): recipient lists split by message template.

    ``choices`` gives the template_key of each reported id; siblings with one template share a row.
    """
    chosen = choices.select("id", "template_key").distinct()
    languages = templates.select("template_key", "lang").distinct()
    return (recipients.select("household_id", "email", F.explode("student_ids").alias("id")).join(chosen, "id")
            .groupBy("household_id", "template_key", "email")
            .agg(F.array_sort(F.collect_set("id")).alias("student_ids"))
            .join(languages, "template_key", "left")
            .select("household_id", "template_key", "lang", "email", "student_ids"))
