"""The export CSV reader and the streaming jobs on small files written by the test (made-up rows)."""

import csv
import os

import pytest

from shelterstar.plans import cleaning
from shelterstar.sources.csv_exports import EXPORT_HEADER, read_export_csv
from shelterstar.sources.tables import EXPORT_COLUMNS

ROWS = [
    # made-up export rows, including padding, quotes, commas and a token
    ("A1", ' Rex "R", Jr ', "07/04/2023 05:30:00 PM", "Jul 2023", "05/01/2020", "Adoption", "NULL", "Dog", "Neutered Male", "3 years", "Boxer", "Brown"),
    ("A2", "Émile", "07/05/2023 09:00:00 AM", "Jul 2023", "", "Transfer", "Partner", "Cat", "Intact  Female", "", "Manx", "Grey"),
    ("A1", ' Rex "R", Jr ', "07/04/2023 05:30:00 PM", "Jul 2023", "05/01/2020", "Adoption", "NULL", "Dog", "Neutered Male", "3 years", "Boxer", "Brown"),
]


def _write_csv(path, order, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, lineterminator="\n")
        w.writerow(order)
        for r in rows:
            values = dict(zip(EXPORT_COLUMNS, r))
            w.writerow([values[EXPORT_HEADER[name]] for name in order])


def test_csv_binds_by_header_name_per_file(spark, tmp_path):
    names = list(EXPORT_HEADER)
    _write_csv(str(tmp_path / "site00" / "outcomes_2023_07.csv"), names, ROWS[:2])
    _write_csv(str(tmp_path / "site01" / "outcomes_2023_08.csv"), list(reversed(names)), ROWS[2:])
    got = read_export_csv(spark, str(tmp_path))
    rows = sorted(tuple(r) for r in got.collect())
    assert len(rows) == 3
    by_file = {r[-1] for r in rows}
    assert by_file == {"site00/outcomes_2023_07.csv", "site01/outcomes_2023_08.csv"}
    a1 = [r for r in rows if r[0] == "A1"]
    assert all(r[1] == ' Rex "R", Jr ' and r[6] is None for r in a1)
    a2 = [r for r in rows if r[0] == "A2"][0]
    assert a2[1] == "Émile" and a2[4] is None and a2[9] is None and a2[8] == "Intact  Female"


def test_csv_fails_on_a_missing_header_column(spark, tmp_path):
    names = [n for n in EXPORT_HEADER if n != "Breed"]
    path = str(tmp_path / "outcomes_2023_07.csv")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator="\n").writerow(names)
    with pytest.raises(ValueError, match="Breed"):
        read_export_csv(spark, str(tmp_path))


def _land(spark, folder, files):
    """Write each file's rows as its own Parquet file, oldest first."""
    import time

    start = len(os.listdir(folder)) if os.path.isdir(folder) else 0
    for i, (name, rows) in enumerate(files, start=start):
        schema = ", ".join(f"{c} string" for c in list(EXPORT_COLUMNS) + ["source_file"])
        df = spark.createDataFrame([r + (name,) for r in rows], schema)
        out = os.path.join(folder, f"f{i:03d}")
        df.coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            os.utime(os.path.join(out, f), (time.time() - 100 + i, time.time() - 100 + i))


def test_clean_rows_written_once_split_by_status(spark, tmp_path):
    from pyspark.sql import functions as F

    raw = spark.createDataFrame(ROWS, list(EXPORT_COLUMNS)).withColumn("source_file", F.lit("f.csv"))
    counts = cleaning.write_clean_outcomes(raw, str(tmp_path / "clean"))
    assert counts == {"accepted": 2, "rejected": 1}
    assert cleaning.read_accepted(spark, str(tmp_path / "clean")).count() == 2
    rejected = cleaning.read_rejected(spark, str(tmp_path / "clean")).first()
    assert rejected.reasons == ["sex_upon_outcome"] and rejected.source_file == "f.csv"


def test_csv_keeps_quoted_line_breaks(spark, tmp_path):
    # made-up row whose name holds a line break inside quotes
    row = ("A7", "Two\nLines", "07/04/2023 05:30:00 PM", "Jul 2023", "05/01/2020", "Adoption", "", "Dog",
           "Neutered Male", "3 years", "Boxer", "Brown")
    _write_csv(str(tmp_path / "outcomes_2023_07.csv"), list(EXPORT_HEADER), [row, ROWS[0]])
    got = {r.animal_id: r for r in read_export_csv(spark, str(tmp_path)).collect()}
    assert len(got) == 2 and got["A7"].name == "Two\nLines" and got["A7"].source_file == "outcomes_2023_07.csv"
