"""Ids come out of a shuffle as they went in, and filters beside small files are small."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderhouse.operators.storage import TableStore, moved, short_id, stage_by_month


def test_ids_of_any_form_survive_a_shuffle(spark):
    # Made-up ids: hexadecimal ones of the usual length, and others that look almost like them.
    digest = "0123456789abcdef" * 2
    ids = [digest, digest.upper(), digest + "\n", digest[:-1], digest[:16], "", "é-1", "\x00" * 16, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(ids)], "n int, id string")
    back = moved(df, ["id"], lambda rows: rows.repartition(3, "id"))
    assert [r.id for r in back.orderBy("n").collect()] == ids
    short = [r.b for r in df.where("id IS NOT NULL").select(short_id("id").alias("b")).collect()]
    assert len(short[0]) == 16 and len({bytes(b) for b in short}) == len(short)


def test_small_files_have_small_filters(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    fact = spark.range(100).select(
        *[F.md5(F.concat(F.lit(c), "id")).alias(c) for c in ("order_id", "customer_key", "product_key", "seller_key")],
        F.lit(20190105).alias("purchase_date_key"),
    )
    store.publish(stage_by_month(store, fact, "fact", parts=1))
    sizes = store.read("fact").select("_metadata.file_size").distinct().collect()
    assert sum(r.file_size for r in sizes) < 500_000
    assert store.read("fact").exceptAll(fact).count() == 0
