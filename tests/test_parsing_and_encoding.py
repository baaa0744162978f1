from pyspark.sql import Row
from pyspark.sql import functions as F

from propensity.functions.parsing import encode_category, parse_integer
from propensity.operators import encode
from propensity.spec import CATEGORY_CODES, ENCODED_COLUMNS


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x string")


def test_parse_integer_cases(spark):
    cases = {
        "28": 28, "28.9": 28, "-2.7": -2, "2480.83": 2480, " 7 ": 7, "28.0": 28,
        "-3": -3, "+5": 5, ".5": 0, "5.": 5, "150": 150, "0": 0, "-0.5": 0,
        "": None, "n/a": None, "4O": None, "31,245": None, "yes": None, "Y": None,
        "1e3": None, "1.2.3": None, "\t7": None, "7 ": None,
        "1234567890123456789": 1234567890123456789, "9223372036854775807.9": 9223372036854775807,
        "-9223372036854775808": -9223372036854775808, "9223372036854775808": None, "9" * 40: None,
        "28\n": None, "28\r": None, "28\u0085": None, "000000000000000000000012": 12,
    }
    df = _one_col(spark, list(cases) + [None])
    got = {r["x"]: r["v"] for r in df.select("x", parse_integer("x").alias("v")).collect()}
    for text, expected in cases.items():
        assert got[text] == expected, text
    assert got[None] is None


def test_encode_category_is_exact(spark):
    codes = CATEGORY_CODES["Gender"]
    df = _one_col(spark, ["Male", "Female", "1", "male", " Male", "Male ", "0.0", "M", None])
    got = [r["v"] for r in df.select(encode_category("x", codes).alias("v")).collect()]
    assert got == [1, 0, 1, None, None, None, 0, None, None]


def _record(**over):
    base = dict(id=1, Gender="Male", Age="44", Driving_License="1", Region_Code="28",
                Previously_Insured="0", Vehicle_Age="> 2 Years", Vehicle_Damage="Yes",
                Annual_Premium="40454", Policy_Sales_Channel="26", Vintage="217", Response="1",
                source_file="incoming/responses/2025-01-01/a.csv", loaded_at=None)
    base.update(over)
    return Row(**base)


def _records(spark, rows):
    from propensity.sources.tables import record_schema

    return spark.createDataFrame(rows, record_schema(True))


def test_encode_and_quarantine_partition_rows(spark):
    rows = [
        _record(),
        _record(id=2, Age="28.9", Annual_Premium="2480.83", Response="1.0"),
        _record(id=3, Gender="male"),                      # off the code book
        _record(id=4, Annual_Premium="31,245", Vintage=""),  # two faults
        _record(id=5, Response=None),
        _record(),                                          # repeated row kept
        _record(id=6, Age="150", Region_Code=" 41 "),       # no range checks
    ]
    raw = _records(spark, rows)
    valid = encode.encode_records(raw)
    bad = encode.quarantine_invalid_records(raw)
    assert sorted(r["id"] for r in valid.collect()) == [1, 1, 2, 6]
    faults = {r["id"]: r["bad_columns"] for r in bad.collect()}
    assert faults == {3: ["Gender"], 4: ["Annual_Premium", "Vintage"], 5: ["Response"]}
    two = valid.filter("id = 2").first()
    assert (two["Age"], two["Annual_Premium"], two["Response"]) == (28, 2480, 1)
    six = valid.filter("id = 6").first()
    assert (six["Age"], six["Region_Code"]) == (150, 41)
    assert valid.columns == ["id", *ENCODED_COLUMNS, "source_file", "loaded_at"]


def test_encode_partition_law_on_odd_table(spark, data_root):
    import os

    from propensity.sources.tables import labelled_records

    raw = labelled_records(spark, os.path.join(data_root, "odd"))
    n = raw.count()
    assert encode.encode_records(raw).count() + encode.quarantine_invalid_records(raw).count() == n
    empty = encode.quarantine_invalid_records(raw).filter(F.size("bad_columns") == 0).count()
    assert empty == 0


def test_value_frequencies_marks_codes(spark):
    raw = _records(spark, [_record(), _record(Gender="male"), _record(Gender=None)])
    got = {(r["column_name"], r["value"]): (r["rows"], r["is_code"])
           for r in encode.value_frequencies(raw).collect()}
    assert got[("Gender", "Male")] == (1, True)
    assert got[("Gender", "male")] == (1, False)
    assert got[("Gender", None)] == (1, False)
    assert got[("Response", "1")] == (3, True)
