"""Data checks count planted violations exactly."""
from __future__ import annotations

import pytest

from caratflow.operators import quality


def test_run_checks_counts_planted_violations(spark):
    df = spark.createDataFrame(
        [(1, "a", 5, "Mon"), (1, "b", None, "Xyz"), (2, None, 40, "Tue"), (3, "c", 0, None), (3, "c", 7, "Sun")],
        "k int, name string, day int, short string")
    suite = {"t": quality.TableChecks(not_null=["name", "day"], unique=["k", "name"],
                                      accepted_values={"short": quality.WEEKDAY_SHORT},
                                      accepted_range={"day": (1, 31)})}
    got = {(r.column_name, r.check_name): r.failures for r in quality.run_checks({"t": df}, suite).collect()}
    assert got == {("name", "not_null"): 1, ("day", "not_null"): 1, ("k", "unique"): 2, ("name", "unique"): 1,
                   ("short", "accepted_values"): 1, ("day", "accepted_range"): 2}


def test_missing_column_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "k int")
    with pytest.raises(ValueError):
        quality.run_checks({"t": df}, {"t": quality.TableChecks(not_null=["absent"])})


def test_single_checks(spark):
    df = spark.createDataFrame([("e1", None, 0), ("e1", "x", 11), ("e2", "", None)], "id string, r string, p bigint")
    assert [r.id for r in quality.check_not_null(df, "r", ["id"]).collect()] == ["e1"]
    assert [(r.value, r.n) for r in quality.check_unique(df, "id").collect()] == [("e1", 2)]
    assert sorted(r.p for r in quality.check_between(df, "p", 1, 10, keep=["id"]).collect()) == [0, 11]
    acc = spark.createDataFrame([("x",)], "s string")
    assert [(r.value, r.n) for r in quality.check_accepted_values(df, "r", acc, "s").collect()] == [("", 1)]
