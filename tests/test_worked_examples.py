"""Plan results over tiny tables, worked out by hand."""

import pytest
from worked import DAY, POSTS, write_tables

from textsieve.plans import  files, profiles

CLEAN = {1: "hola mira paz", 2: "porque no", 3: None, 4: "hola hola casa", 5: "canción paz sol", 6: 'maã±ana na "x", y'}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("worked")))


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_profiles(spark, folder):
    names = ["row_id", "tweet_text", "class", "source_file", "created_at", "loaded_at"]
    kinds = ["bigint", "string", "string", "string", "timestamp_ntz", "timestamp_ntz"]
    assert found(profiles.table_overview(spark, folder)) == [
        (i + 1, n, k, k == "string", 6, 6) for i, (n, k) in enumerate(zip(names, kinds))]
    assert dict(found(profiles.null_counts(spark, folder))) == {n: int(n in ("tweet_text", "class")) for n in names}
    assert found(profiles.short_texts(spark, folder)) == [(2, "xq NO", "riesgo")]
    assert found(profiles.class_distribution(spark, folder)) == [("control", 3, 0.6), ("riesgo", 2, 0.4)]
    light = CLEAN | {2: "xq no"}
    assert found(profiles.before_after(spark, folder)) == [(i, t, light[i]) for i, t, _ in POSTS]
    assert found(files.profile_clean_job(spark, folder)) == [
        (i, t, c, "a.xlsx", DAY, DAY, None if t is None else len(t), light[i]) for i, t, c in POSTS]


def test_workbook_rows_are_repaired(spark, folder):
    assert found(files.repair_export_job(spark, folder)) == [("w.xlsx", 2, "Mañana", "riesgo"), ("w.xlsx", 4, "7", None)]
