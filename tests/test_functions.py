"""Tests for column expressions and DataFrame helpers."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col, count_distinct

from firstsight.functions.frames import collect_bounded, create_local_df
from firstsight.functions.keys import key_hash, deterministic_id
from firstsight.functions.names import (
    bare_account,
    company_account,
    is_named,
    mail_domain,
    network_of,
    short_host,
)
from firstsight.functions.quoting import quoted, text_literal
from firstsight.functions.times import timestamp_ntz_lit, seconds_between
from firstsight.settings import Domains
from tests.tables import at


def apply_to_values(spark, function, values):
    df = create_local_df(spark, [(value,) for value in values], "value string")
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            bare_account,
            {
                " CORP\\Ann ": "ann",
                "a\\b\\Ö@x@y": "ö",
                "ann": "ann",
                "@x": "",
                None: None,
            },
        ),
        (
            partial(company_account, domains=Domains("corp.example", "corp")),
            {
                "CORP\\Ann": "ann",
                "ann@Corp.example ": "ann",
                "other\\ann": "other\\ann",
            },
        ),
        (short_host, {" H1.quorvale.example": "h1", "h2": "h2", ".x": ""}),
        (
            mail_domain,
            {
                '"a@b"@FAR.example ': "far.example",
                "cut@ ": None,
                "nobody": None,
                None: None,
            },
        ),
        (
            network_of,
            {
                "10.2.3.4": "10.2.3.0/24",
                "10.02.3.4:80": "10.02.3.0/24",
                "1.2.3.4\n": "1.2.3.4\n",
                "": "",
            },
        ),
        (is_named, {"ann": True, "": False, "-": False, None: False}),
    ],
)
def test_names_are_normalized(spark, function, cases):
    assert apply_to_values(spark, function, cases) == list(cases.values())


def test_ids_and_hashes_do_not_collide_on_nulls_empty_strings_or_separators(spark):
    keys = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("a|b", "c"),
        ("a", "b|c"),
        ("null", "a"),
        (None, None),
    ]
    df = create_local_df(spark, keys * 2, "x string, y string")
    counts = df.select(
        count_distinct(deterministic_id("x", "y")), count_distinct(key_hash(["x", "y"]))
    ).first()
    assert tuple(counts) == (len(keys), len(keys))


def test_quoted_literals_and_identifiers_round_trip(spark):
    texts = [
        "o'neil",
        "back\\slash\\",
        "'); --",
        "${spark.app.name}",
        "Вход",
        "",
        "\U0001f600\n",
    ]
    assert list(spark.range(1).selectExpr(*map(text_literal, texts)).first()) == texts
    assert spark.range(1).toDF("a.b `c`").selectExpr(quoted("a.b `c`")).first()[0] == 0


@pytest.mark.parametrize(
    ("length", "seconds"), [(1.9, 1), (-0.1, -1), (0, 0), (40 * 86400, 40 * 86400)]
)
def test_seconds_between_rounds_down_and_ignores_dst(spark, length, seconds):
    start = at("03-01 00:00")
    elapsed_col = seconds_between(
        timestamp_ntz_lit(start), timestamp_ntz_lit(start + timedelta(seconds=length))
    )
    assert spark.range(1).select(elapsed_col).first()[0] == seconds


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "rules", limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3 rules"):
        collect_bounded(spark.range(4), "rules", limit=3)
