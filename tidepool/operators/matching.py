"""Finding rows that mean the same person in spite of typing errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.graphs import connected_components
from tidepool.session import written

#: Up to so many rows with one contact, comparing all their names costs less than a join key for each letter of a name.
FEW_ROWS = 20


def without_one_letter(name: str):
    """``name`` itself and every text that is left when one of its characters goes, as an array."""
    places = F.sequence(F.lit(0), F.length(name))
    return F.array_distinct(F.transform(places, lambda k: F.concat(F.substring(name, F.lit(1), k), F.substring(name, k + 2, F.length(name)))))


def same_people(people: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between rows of ``people(node, email, phone, name)`` that share a contact and nearly a name.

    Names may differ by one inserted, deleted or replaced character. A contact
    that only one row has links nothing and is left out first. All names of a
    contact with few rows are compared. Where many rows share one, only
    candidates are: two such names have a text in common once each may lose a
    character, so those texts serve as join keys. Rows with the same contact and
    name are linked to one of them, so a contact that very many rows share costs
    one link per row and not one per pair.
    """
    contact = F.explode(F.array(F.concat(F.lit("@"), "email"), F.concat(F.lit("+"), "phone")))
    reached = people.where("name IS NOT NULL").select("node", "name", contact.alias("contact")).where("length(contact) > 1")
    uses = written(reached.groupBy("contact").agg(F.count("*").alias("uses")).where("uses > 1"), "contact-uses")
    shared = written(reached.join(uses, "contact"), "shared-contacts")
    firsts = shared.groupBy("contact", "uses", "name").agg(F.min("node").alias("first"))
    same = shared.join(firsts, ["contact", "uses", "name"]).select(F.col("node").alias("a"), F.col("first").alias("b"))
    keys = F.when(F.col("uses") <= FEW_ROWS, F.array(F.lit(""))).otherwise(without_one_letter("name"))
    keyed = firsts.select("contact", "uses", "name", "first", F.explode(keys).alias("key"))
    # Both sides keep the same columns under the same names, so Spark shuffles them once.
    x, y = keyed.alias("x"), keyed.alias("y")
    pairs = x.join(y, F.expr("x.contact = y.contact AND x.uses = y.uses AND x.key = y.key AND x.name < y.name"))
    near = pairs.where("levenshtein(x.name, y.name, 1) >= 0").select(F.col("x.first").alias("a"), F.col("y.first").alias("b"))
    return same.unionByName(near).where("a <> b").distinct()


def duplicate_groups(people: DataFrame, ids: list[str], group_by: str) -> DataFrame:
    """Members of each group of two or more rows that are probably one person: ``ids``, ``group_id`` and ``group_size``.

    ``people`` has FirstName, LastName, Email and Phone. Emails count trimmed and
    in lower case, phones by their digits, names trimmed and in lower case; what
    is null or empty matches nothing. Matches chain, and ``group_id`` is the
    smallest ``group_by`` in the group.
    """
    name = F.lower(F.concat(F.trim("FirstName"), F.lit(" "), F.trim("LastName")))
    rows = written(people.select(
        *ids, F.monotonically_increasing_id().alias("node"), name.alias("name"),
        F.lower(F.trim("Email")).alias("email"), F.regexp_replace("Phone", "[^0-9]", "").alias("phone"),
    ), "people")
    members = written(rows.select(*ids, "node").join(connected_components(same_people(rows)), "node"), "members")
    groups = members.groupBy("component").agg(F.min(group_by).alias("group_id"), F.count("*").alias("group_size"))
    return members.join(groups, "component").select(*ids, "group_id", "group_size")
