"""Rules that jobs promise to keep when their input breaks them, on copies of the tables that are damaged here."""

import pytest
from pyspark.sql import functions as F

from loanframe.operators.summaries import running_figures, summarise_deliveries
from loanframe.plans import applicant, balances, bureau, encoders, quality
from loanframe.session import fresh_dir
from loanframe.sources.quarantine import read_checked_csv
from loanframe.sources.tables import APPLICANT_TABLES, read_table, table_path
from oracle import data_dir


def changed(spark, **tables):
    """A folder with the applicant tables and bureau, where ``tables`` replaces some (name -> function of the old one)."""
    folder = fresh_dir(spark, "test-changed")
    for name in (*APPLICANT_TABLES, "bureau"):
        rows = read_table(spark, data_dir("sf0.001"), name, clean_nan=False)
        tables.get(name, lambda t: t)(rows).write.parquet(table_path(folder, name))
    return folder


def test_a_repeated_applicant_stops_the_ingest(spark):
    folder = changed(spark, application_test=lambda t: t.unionByName(t.limit(1)))
    with pytest.raises(Exception, match="more than once"):
        quality.applicant_ingest(spark, folder).collect()


def test_an_unknown_status_stops_the_recoding(spark):
    odd = F.when(F.col("sk_id_bureau") % 50 == 0, "On hold").otherwise(F.col("credit_active"))
    folder = changed(spark, bureau=lambda t: t.withColumn("credit_active", odd))
    with pytest.raises(Exception, match="On hold"):
        bureau.credit_active_ordinal(spark, folder).collect()


def test_unknown_statuses_are_quarantined_and_orphans_counted(spark):
    odd = F.when(F.col("sk_id_bureau") % 50 == 0, "On hold").otherwise(F.col("credit_active"))
    lost = F.when(F.col("sk_id_bureau") % 50 == 1, -1).otherwise(F.col("sk_id_curr"))
    folder = changed(spark, bureau=lambda t: t.withColumns({"credit_active": odd, "sk_id_curr": lost}))
    rows = read_table(spark, folder, "bureau").distinct()
    found = bureau.clean_bureau(spark, folder, fresh_dir(spark, "test-clean"))
    held = spark.read.parquet(found.quarantine_path)
    assert found.quarantined_rows == held.count() == rows.where("sk_id_bureau % 50 = 0").count() > 0
    assert {r[0] for r in held.select("raw_credit_active").distinct().collect()} == {"On hold"}
    people = {r[0] for t in APPLICANT_TABLES for r in read_table(spark, folder, t).select("sk_id_curr").collect()}
    keys = [r[0] for r in rows.where("sk_id_bureau % 50 <> 0").select("sk_id_curr").collect()]
    assert found.orphan_rows == sum(k not in people for k in keys) > 0


def test_own_label_never_reaches_the_encoding(spark):
    folder = data_dir("sf0.001")
    one = read_table(spark, folder, "application_train").orderBy("sk_id_curr").first()["sk_id_curr"]
    flipped = F.when(F.col("sk_id_curr") == one, 1 - F.col("target")).otherwise(F.col("target"))
    other = changed(spark, application_train=lambda t: t.withColumn("target", flipped))
    before, after = ({r["sk_id_curr"]: tuple(r) for r in encoders.nominal_target_encoding(spark, d).collect()} for d in (folder, other))
    assert before[one] == pytest.approx(after[one], rel=1e-12)
    assert any(before[k] != pytest.approx(after[k]) for k in before)


def test_gaps_of_a_training_group_add_up_to_nothing(spark):
    folder = data_dir("odd")
    gaps = applicant.peer_group_distance(spark, folder).join(read_table(spark, folder, "application_train").select("sk_id_curr", "name_housing_type"), "sk_id_curr")
    for r in gaps.groupBy("name_housing_type").agg(F.sum("credit_gap_housing"), F.sum("goods_gap_housing")).where("name_housing_type IS NOT NULL").collect():
        assert r[1:] == pytest.approx((0, 0), abs=0.01)


def test_running_figures_follow_new_deliveries(spark):
    rows = balances.pos_rows(spark, data_dir("sf0.01")).distinct().persist()
    months = [r[0] for r in rows.select(F.trunc("loaded_at", "month").alias("m")).distinct().orderBy("m").collect()]
    cut = months[len(months) * 2 // 3]
    store = fresh_dir(spark, "test-deliveries")
    columns = (store, "loaded_at", "sk_id_prev", "cnt_instalment_future")
    summarise_deliveries(rows.where(F.col("loaded_at") < F.lit(cut)), *columns)
    summarise_deliveries(rows, *columns)
    summarise_deliveries(rows, *columns)
    got = running_figures(spark, store).orderBy("load_month").collect()
    assert [r["load_month"] for r in got] == months and got[-1]["n_rows"] == rows.count()
    for r in got[:: max(1, len(got) // 8)]:
        seen = rows.where(F.trunc("loaded_at", "month") <= F.lit(r["load_month"])).select("sk_id_prev", F.nanvl("cnt_instalment_future", F.lit(None)).alias("v")).toPandas()
        assert r["n_ids"] == pytest.approx(seen["sk_id_prev"].nunique(), rel=0.05)
        v = seen["v"].dropna()
        for value, share in ((r["median"], 0.5), (r["p90"], 0.9)):
            assert (v == value).any() and (v <= value).mean() >= share - 0.02 and (v >= value).mean() >= 1 - share - 0.02


def test_malformed_records_are_reported_not_nulled(spark):
    folder = fresh_dir(spark, "test-records")
    # Made up for the test: two sound records, the second with quotes, a comma and a line break, then one fault each.
    lines = ["a,b,c", "1,2.5,x", '2,,"say ""hi"", then\nleave"', "3,many,x", "4,1.5", "5,1.5,x,y", '6,"1,5",x', "7,NaN,"]
    spark.createDataFrame([("\n".join(lines),)], "text string").coalesce(1).write.text(folder)
    schema = spark.createDataFrame([], "a long, b double, c string").schema
    found = read_checked_csv(spark, folder, schema)
    assert found.sound.schema == schema
    assert sorted(map(tuple, found.sound.collect())) == [(1, 2.5, "x"), (2, None, 'say "hi", then\nleave'), (7, None, None)]
    assert {r["a"]: r["reason"] for r in found.quarantine.collect()} == {3: "value", 4: "short", 5: "long", 6: "value"}
    assert {r["a"]: r["_raw_record"] for r in found.quarantine.collect()}[5] == "5,1.5,x,y"
