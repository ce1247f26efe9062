"""Groups of customers with typing errors against a version that compares all pairs."""

from __future__ import annotations

import random

import pytest

from tidepool.operators import matching
from tidepool.operators.matching import duplicate_groups
from tidepool.session import read_table, written

PEOPLE = "id long, FirstName string, LastName string, Email string, Phone string"


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1 :] == b[k + 1 :] or a[k + 1 :] == b[k:] or a[k:] == b[k + 1 :]


def plain_groups(rows: list[tuple]) -> set[tuple]:
    people = []
    for key, first, last, email, phone in rows:
        name = None if first is None or last is None else f"{first.strip(' ')} {last.strip(' ')}".lower()
        people.append((key, name, (email or "").strip(" ").lower(), "".join(c for c in phone or "" if c in "0123456789")))
    group = list(range(len(people)))
    for i, (_, name, email, phone) in enumerate(people):
        for j in range(i):
            _, other, mail, number = people[j]
            if name is not None and other is not None and (email and email == mail or phone and phone == number) and one_edit(name, other):
                group = [group[i] if g == group[j] else g for g in group]
    found = set()
    for g in set(group):
        keys = [people[k][0] for k in range(len(people)) if group[k] == g]
        if len(keys) > 1:
            found |= {(key, min(keys), len(keys)) for key in keys}
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_made_up_people(spark, seed):
    """Few letters, so that names, phones and emails meet by chance, a contact that many share, and missing values."""
    draw = random.Random(seed)
    rows = []
    for key in range(400):
        first, last = ("".join(draw.choice("abÉ") for _ in range(draw.randrange(0, 5))) for _ in range(2))
        email = draw.choice([None, "", " ", "Shared@x.test", f"{draw.randrange(80)}@x.test "])
        phone = draw.choice([None, "n/a", f"({draw.randrange(60)}) 1-2", f"{draw.randrange(60)}12"])
        rows.append((key, draw.choice([first, f" {first}", None]), last, email, phone))
    found = duplicate_groups(spark.createDataFrame(rows, PEOPLE), ["id"], "id")
    assert {tuple(r) for r in found.collect()} == plain_groups(rows)
    assert duplicate_groups(spark.createDataFrame([], PEOPLE), ["id"], "id").count() == 0


def test_given_customers(spark, odd):
    people = read_table(spark, odd, "customers").selectExpr("CustomerID id", "FirstName", "LastName", "Email", "Phone").orderBy("id").limit(400)
    shorter = people.selectExpr("id + 1000000 id", "FirstName", "left(LastName, length(LastName) - 1) LastName", "Email", "null Phone")
    rows = people.unionByName(shorter).collect()
    found = {tuple(r) for r in duplicate_groups(spark.createDataFrame(rows, PEOPLE), ["id"], "id").collect()}
    assert found and found == plain_groups([tuple(r) for r in rows])


def test_contacts_of_one_row_are_left_out_early(spark, monkeypatch):
    """Made-up people with contacts of their own, except two: no stored step has more rows than there are people."""
    stored = {}

    def counted(df, name):
        rows = written(df, name)
        stored[name] = rows.count()
        return rows

    monkeypatch.setattr(matching, "written", counted)
    rows = [(key, "Anna", "Example", f"{key}@x.test", f"555{key}") for key in range(50)] + [(50, "Ana", "Example", "7@x.test", None)]
    found = duplicate_groups(spark.createDataFrame(rows, PEOPLE), ["id"], "id")
    assert {tuple(r) for r in found.collect()} == {(7, 7, 2), (50, 7, 2)}
    assert max(stored.values()) == len(rows)


@pytest.mark.parametrize("few", [0, 3, 1000])
def test_few_and_many_rows_with_one_contact_give_the_same_groups(spark, monkeypatch, few):
    """Made-up people, some alike in every column, with two to six rows for each phone."""
    monkeypatch.setattr(matching, "FEW_ROWS", few)
    draw = random.Random(3)
    rows = [(key, draw.choice(["Ann", "Anna", "Hannah", None]), draw.choice(["Li", "L", ""]), None, str(phone))
            for key, phone in enumerate(phone for phone in range(40) for _ in range(2 + phone % 5))]
    assert {tuple(r) for r in duplicate_groups(spark.createDataFrame(rows, PEOPLE), ["id"], "id").collect()} == plain_groups(rows)
