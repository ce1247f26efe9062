"""Nightly loads and customer history from whole drop files."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import uuid

import pandas as pd
import pytest
from tidepool.plans.landed import customer_history, parse_lines

#: Made-up drop files, some of them broken on purpose.
FILES = [
    ("a/CUST_MSTR_20310301.csv", 'CustomerID,Name,City\n1,Ann,"Rome, ""old""\ntown"\n2,Bo,\n\n,Nobody,X\n'),
    ("b/CUST_MSTR_20310301.csv", "City,CustomerID\nOslo,3\nBern,3\n"),
    ("a/CUST_MSTR_20310302.csv", "CustomerID,Name,City\n2,Bo,\n"),
    ("a/CUST_MSTR_20310303.csv", "CustomerID,Name,City\n2,Bo,Kyiv\nx,Bad,Bad\n"),
    ("b/CUST_MSTR_20310303.csv", "CustomerID,Name,City\n2,Bo,Lima,more\n"),
    ("a/CUST_MSTR_20310304.csv", "CustomerID,Name,City\n2,Bo,Lima\n3,,Bern\n"),
    ("a/CUST_MSTR_20310305.csv", "CustomerID,Name,City\n2,Bo,\n"),
    ("a/CUST_MSTR_20310306.csv", ""), ("b/CUST_MSTR_20310306.csv", None), ("a/CUST_MSTR_20310231.csv", "CustomerID\n9\n"),
    ("a/cust_mstr_20310306.csv", "CustomerID\n9\n"), (None, "CustomerID\n9\n"),
]


def test_versions_follow_file_dates(spark):
    files = spark.createDataFrame(FILES, "file_path string, content string")
    found = sorted(tuple(r) for r in customer_history(files).collect())
    first, fourth, fifth = (dt.date(2031, 3, day) for day in (1, 4, 5))
    assert found == [
        (1, 1, "Ann", 'Rome, "old"\ntown', first, None),
        (2, 1, "Bo", None, first, fourth), (2, 2, "Bo", "Lima", fourth, fifth), (2, 3, "Bo", None, fifth, None),
        (3, 1, None, "Bern", first, None),
    ]
    assert customer_history(files.limit(0)).count() == 0


def test_header_only_files_have_no_lines_and_empty_files_fail():
    assert parse_lines("CustomerID,Name\n", ["CustomerID"]) == []
    assert parse_lines("", ["CustomerID"]) is None and parse_lines("\n", ["CustomerID"]) is None


#: Made-up files of five nights: one night without files of a feed, one on which all fail, and a file with only a header.
NIGHTS = [
    (1, "a/CUST_MSTR_20310301.csv", "CustomerID,Name,City\n1,Ann,Rome\n1,Ann,Oslo\n,No,Id\n"),
    (1, "b/CUST_MSTR_20310228.csv", "City,CustomerID\nBern,2\n"),
    (1, "a/CUST_MSTR_2031.csv", "CustomerID\n9\n"),
    (2, "a/master_child_export-20310302.csv", "MasterID,ChildName,Value\n5,kid,NaN\n5,kid,\n"),
    (3, "a/CUST_MSTR_20310303.csv", "CustomerID,Name,City\nx,Bad,Id\n"),
    (3, "b/CUST_MSTR_20310303.csv", ""),
    (3, "a/master_child_export-20310303.csv", "MasterID\n"),
    (4, "a/CUST_MSTR_20310304.csv", "CustomerID,Name,City\n7,Bo,Kyiv\n"),
    (4, "b/CUST_MSTR_20310304.csv", "CustomerID\n7,Bo\n"),
    (5, "a/other_20310305.csv", "CustomerID\n7\n"),
]


def landed(spark, nights):
    rows = [(path, dt.date(2031, 3, night), text) for night, path, text in NIGHTS if night in nights]
    return spark.createDataFrame(rows, "file_path string, landed_on date, content string")
