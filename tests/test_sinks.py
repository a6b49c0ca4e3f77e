from loginledger.streaming import sinks
from loginledger.streaming import serving_table as st


def test_overwrite_and_preview(spark, scratch, capsys):
    df = spark.createDataFrame([("2022-01", 3)], "month string, total_logins long")
    sinks.overwrite(df, scratch + "/t")
    sinks.overwrite(df.union(df), scratch + "/t")
    assert spark.read.parquet(scratch + "/t").count() == 2
    sinks.preview(df, 5, schema=True)
    assert "2022-01" in capsys.readouterr().out


def test_replace_all_drops_old_batches(spark, scratch):
    df = spark.createDataFrame([("2022-01", 3), ("2022-02", 4)], "month string, total_logins long")
    st.write_batch(df, scratch + "/s", 7)
    st.replace_all(df.where("month = '2022-02'"), scratch + "/s")
    assert [(r.month, r.batch_id) for r in st.read_current(spark, scratch + "/s", ["month"]).collect()] == \
        [("2022-02", 0)]
