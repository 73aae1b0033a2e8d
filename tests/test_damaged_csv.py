"""CSV with line breaks inside text, records cut off and values of the wrong type."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from skylag.sources.damaged_csv import load_damaged_csv, read_damaged_csv

SCHEMA = (
    T.StructType().add("id", T.IntegerType()).add("note", T.StringType()).add("day", T.DateType()).add("at", T.TimestampType())
)
HEADER = "id,note,day,at"
# Records made up for the test, some of them damaged on purpose.
WHOLE = {
    '1,"one, ""two""\nthree\r\nfour ",2024-02-29,2024-02-29 23:59:59.000001': (
        1, 'one, "two"\nthree\r\nfour ', dt.date(2024, 2, 29), 1_709_251_199_000_001),
    '2,"",,': (2, "", None, None),
    "3,,2024-01-01,2024-01-01 00:00:00": (3, None, dt.date(2024, 1, 1), 1_704_067_200_000_000),
    ',"\\",,2024-01-01 00:00:00.5': (None, "\\", None, 1_704_067_200_500_000),
}
BROKEN = ['5,"cut ""off""\nhere",2024-01-01', "x6,,2024-01-01,", '7,"a",2024-01-01,2024-01-01 00:00:00,more', "8"]


def write(folder, name, records):
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes("".join(f"{r}\n" for r in (HEADER, *records)).encode())


def values(df):
    return {tuple(r) for r in df.selectExpr("id", "note", "day", "unix_micros(at)").collect()}


def test_broken_records_are_kept_as_sent_and_change_no_other(spark, tmp_path):
    mixed = [r for pair in zip(WHOLE, BROKEN) for r in pair]
    write(tmp_path / "sent", "a.csv", mixed)
    write(tmp_path / "sent", "b.csv", [])
    whole, broken = load_damaged_csv(spark, str(tmp_path / "sent"), SCHEMA, str(tmp_path / "loaded"))
    assert values(whole) == set(WHOLE.values()) and whole.count() == len(WHOLE)
    assert sorted(r[0] for r in broken.collect()) == sorted(BROKEN)
    # Counting or picking single columns judges records the same way.
    records = read_damaged_csv(spark, str(tmp_path / "sent"), SCHEMA)
    assert records.count() == len(mixed)
    assert records.where("id IS NOT NULL").select("id").count() == 3


def test_long_files_keep_every_broken_record(spark, tmp_path):
    text = "long text\n" * 3_000
    broken = [f'{i},"{i} {text}"' for i in range(100)]
    write(tmp_path / "sent", "a.csv", [r for i, b in enumerate(broken) for r in (b, f'{i},"{text}",,')])
    whole, kept = load_damaged_csv(spark, str(tmp_path / "sent"), SCHEMA, str(tmp_path / "loaded"))
    assert {r["note"] for r in whole.collect()} == {text} and whole.count() == 100
    assert sorted(r[0] for r in kept.collect()) == sorted(broken)


def test_a_delivery_without_records_gives_two_empty_tables(spark, tmp_path):
    write(tmp_path / "sent", "a.csv", [])
    whole, broken = load_damaged_csv(spark, str(tmp_path / "sent"), SCHEMA, str(tmp_path / "loaded"))
    assert whole.isEmpty() and broken.isEmpty() and whole.schema.names == SCHEMA.names
