"""Small tables for the project's deliberate rules and their edge cases.

Each row here is made up for the test: birth dates in both field orders and
in formats that must not parse, gender spellings, tied votes, one-class and
all-tied bags, values equal to a threshold, a histogram maximum and runs
with one label absent.
"""

import math

from pyspark.sql import functions as F

from bagspark.functions.annotations import age_years, gender_flag, parse_birth_date
from bagspark.operators import bags as B
from bagspark.operators import cohorts as C
from bagspark.operators.features import outlier_count


def test_birth_dates_follow_the_separator_and_reject_other_forms(spark):
    rows = [("3/4/1950",), ("12/31/1960",), ("4-3-1950",), ("31-12-1960",), ("1950-03-04",), ("3/4/50",),
            ("13/1/1950",), ("31/12/1960",), (" 3/4/1950",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "dob string")
           .select(parse_birth_date("dob").cast("string")).collect()]
    assert got == ["1950-03-04", "1960-12-31", "1950-03-04", "1960-12-31", None, None, None, None, None, None, None]


def test_age_counts_whole_days_to_the_reference_date(spark):
    row = spark.createDataFrame([("2000-03-01",)], "d string").select(
        age_years(F.col("d").cast("date"), "2024-03-01").alias("age")).first()
    assert math.isclose(row["age"], 8766 / 365.25, rel_tol=1e-15)


def test_gender_flag_is_case_sensitive(spark):
    rows = [("F",), ("f",), ("female",), ("Female",), ("M",), ("male",), ("FEMALE",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "g string").select(gender_flag("g")).collect()]
    assert got == [1, 1, 1, 0, 0, 0, 0, None]


def test_one_class_entropy_and_tied_dominance(spark):
    rows = [("t", "one", 0)] * 3 + [("t", "tied", 0), ("t", "tied", 1)] + [("t", "mix", 0)] * 3 + [("t", "mix", 1)]
    df = spark.createDataFrame(rows, "cohort string, bag_id string, class_id int")
    got = {r["bag_id"]: r for r in B.class_counts(df, 3).select(
        "bag_id", B.entropy(3).alias("h"), B.dominance_ratio(3).alias("ratio")).collect()}
    assert math.isclose(got["one"]["h"], -math.log(1.001), rel_tol=1e-12)
    assert got["one"]["ratio"] is None and got["tied"]["ratio"] is None
    assert got["mix"]["ratio"] == 3.0


def test_outliers_need_to_be_strictly_above_the_threshold(spark):
    df = spark.createDataFrame([(1.0, 5.0), (1.5, None), (0.5, 6.0)], "a double, b double")
    got = [r[0] for r in df.select(outlier_count({"a": 1.0, "b": 5.0, "c": None})).collect()]
    assert got == [0, 1, 1]


def test_histogram_closes_its_last_bin_and_drops_values_outside(spark):
    rows = [("trainset", 0.0), ("trainset", 10.0), ("trainset", 5.0), ("testset", 10.0), ("testset", 11.0),
            ("testset", -1.0), ("testset", None)]
    df = spark.createDataFrame(rows, "cohort string, x double")
    got = {(r["cohort"], r["bin"]): r for r in C.density_histogram(df, ["x"], n_bins=4).collect()}
    assert len(got) == 8
    assert [got[("trainset", b)]["n"] for b in (1, 2, 3, 4)] == [1, 0, 1, 1]
    assert [got[("testset", b)]["n"] for b in (1, 2, 3, 4)] == [0, 0, 0, 1]
    assert math.isclose(got[("testset", 4)]["density"], 1 / (1 * 2.5))
