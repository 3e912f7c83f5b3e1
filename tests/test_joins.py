"""A salted lookup returns exactly the plain join, hot keys and missing keys included."""

from __future__ import annotations

from orderhouse.operators.joins import salted_lookup


def test_salted_lookup_equals_plain_join(spark):
    # Made-up rows: seller 'hot' holds most facts; 'gone' has no dimension row.
    facts = spark.createDataFrame(
        [(f"o{i}", "hot" if i % 3 else "cold") for i in range(300)] + [("o999", "gone"), ("o998", None)],
        "order_id string, seller_key string",
    )
    dim = spark.createDataFrame([("hot", "SP"), ("cold", "RJ"), ("idle", "MG")], "seller_id string, state string")
    for how in ("inner", "left"):
        got = salted_lookup(facts, dim, "seller_key", "seller_id", ("order_id",), how=how, salts=4)
        want = facts.join(dim, facts["seller_key"] == dim["seller_id"], how)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
        assert got.columns == want.columns
