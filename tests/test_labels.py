"""Label corrections and label variants."""

from tillstar.plans.labels import apply_edits, variants


def test_edits_chain_revert_and_ignore(spark):
    entries = spark.createDataFrame(
        [("payment", 1, "Card"), ("payment", 2, "Cash"), ("payment", 3, "Bank card"), ("city", 1, "Lorvale")],
        "dictionary string, id long, label string",
    )
    edits = spark.createDataFrame(
        [
            (1, "payment", "Card", "Bank card"),  # now two entries share a label; both keep their ids
            (2, "payment", "Bank card", "Debit card"),  # applies to both
            (3, "payment", "Nope", "X"),  # names no label
            (4, "city", "Lorvale", "Lorvale"),  # changes nothing
            (5, "payment", "Cash", "Coins"),
            (6, "payment", "Coins", "Cash"),  # reverts
        ],
        "edit_id long, dictionary string, old_label string, new_label string",
    )
    got = sorted(tuple(r) for r in apply_edits(entries, edits).collect())
    assert got == [
        ("city", 1, "Lorvale"), ("payment", 1, "Debit card"), ("payment", 2, "Cash"), ("payment", 3, "Debit card"),
    ]


def test_variants_group_folded_labels(spark):
    decomposed, composed = "Lu\u0301maresa", "L\u00famaresa"
    entries = spark.createDataFrame(
        [("payment", 1, "Card"), ("payment", 2, "card "), ("payment", 3, "Cash"),
         ("city", 1, decomposed), ("city", 2, composed), ("gender", 1, "Card")],
        "dictionary string, id long, label string",
    )
    got = sorted(tuple(r) for r in variants(entries).collect())
    folded = "l\u00famaresa"
    assert got == [
        ("city", 1, decomposed, folded, 2), ("city", 2, composed, folded, 2),
        ("payment", 1, "Card", "card", 2), ("payment", 2, "card ", "card", 2),
    ]


def test_starting_dimensions_equal_a_full_load_on_that_day(spark, small_dir):
    import datetime as dt

    from tillstar.plans import star
    from tillstar.plans.labels import starting_dimensions
    from tillstar.plans.warehouse import full_refresh
    from tillstar.sources.layers import scratch_root

    raw = spark.read.parquet(f"{small_dir}/raw_receipts.parquet")
    day = dt.date(2023, 1, 1)
    wh = full_refresh(spark, raw, scratch_root(spark, "test-dated"), as_of=day)
    dims = starting_dimensions(spark, wh.read("dictionaries"), day)
    for name in star.DIMENSIONS:
        assert sorted(map(tuple, dims[name].collect()), key=repr) == sorted(map(tuple, wh.table(name).collect()), key=repr)


def test_reload_keeps_middle_label_after_revert(spark, small_dir):
    from pyspark.sql import functions as F

    from tillstar.plans.labels import run_label_edit_reload

    out = run_label_edit_reload(spark, small_dir).filter(F.col("dimension") == "payment")
    wallet = out.filter(F.col("label").isin("Mobile wallet", "E-wallet")).orderBy("id").collect()
    by_key = {}
    for r in wallet:
        by_key.setdefault(r["key_id"], []).append((r["label"], r["is_current"]))
    edited = [v for v in by_key.values() if len(v) > 1]
    assert edited and all(v == [("Mobile wallet", False), ("E-wallet", True)] for v in edited)
    closed = out.filter(~F.col("is_current")).collect()
    assert all(r["end_ts"] >= r["start_ts"] for r in closed)
