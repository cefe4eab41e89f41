"""Stages of the corpus pipeline on made-up documents."""

from corpus_pipeline import STAGES, one_of_each_group, run, without_benchmark_passages, without_repeated_passages


def test_near_copies_are_dropped_by_row(spark):
    text = {k: " ".join(f"{k}{j}" for j in range(40)) for k in "abcdef"}
    rows = [
        (5, text["a"]), (5, text["a"]), (3, text["b"]), (7, text["b"]), (7, text["c"]), (None, text["d"]), (9, text["d"] + " end"),
        (None, text["e"]), (None, text["e"]), (8, text["f"]), (2, text["f"]), (10, None), (10, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(5, text["a"]), (3, text["b"]), (7, text["c"]), (9, text["d"] + " end"), (None, text["e"]), (2, text["f"]), (10, None), (10, None)]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, want))


def test_rows_without_an_id_of_their_own_lose_passages_too(spark, tmp_path):
    item = " ".join(f"item{k}" for k in range(15))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"start {item}"), (None, "clean"), (4, f"{item} end"), (4, "clean too")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.text for r in without_benchmark_passages(spark, docs, str(tmp_path)).collect()) == ["clean", "clean too"]
    left = without_repeated_passages(spark, docs, "").collect()
    assert sum(item in r.text for r in left) == 1 and len(left) == 4


def test_all_stages_on_odd_rows(spark, tmp_path):
    english, german = "the cat sat on the mat and looked at number", "der Hund lag auf der Wiese und sah die Zahl"
    rows = [(k if k % 7 else None, " ".join(f"{(english, german)[k % 2]} {k * j}." for j in range(1, 9)), ("en", "de")[k % 2], "web") for k in range(120)]
    rows += [(200, rows[1][1], "de", "web"), (201, None, None, None), (202, "", "en", "web")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, rows[2][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces = run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in pieces}
    assert len(STAGES) == 5 and len(kept) > 20 and not kept & {2, 200, 201, 202}
