import corpus_pipeline as pipeline

from .rows import odd_rows, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_take_effect_and_keep_columns(spark, scratch):
    good = [(k, prose(k + 20000, 60 + k % 50)) for k in range(400)]
    poor = [(1000 + k, prose(k + 5000, 80).upper().replace(" ", "!! ")) for k in range(100)]
    shared = prose(9000, 60)
    rows = good + poor + [(2000, good[7][1])] + [(2001 + k, f"{prose(7000 + k, 70)} {shared} {prose(8000 + k, 70)}") for k in range(2)]
    rows += [(3000 + k, text) for k, (_, text) in enumerate(odd_rows())]
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in rows], SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1) for i, _ in good[::2]] + [(i, 0) for i, _ in poor[::2]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")

    kept = {}
    for name, stage in pipeline.STAGES:
        docs = pipeline.settle(stage(spark, docs, scratch), "stage")
        if name != "tokens":
            assert docs.dtypes == [tuple(x.split(" ")) for x in SCHEMA.replace("long", "bigint").split(", ")]
            kept[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = {i for i, _ in good}
    assert clean <= kept["quality classifier"].keys() and not {i for i, _ in poor} & kept["quality classifier"].keys()
    assert clean <= kept["near-duplicates"].keys() and 2000 not in kept["near-duplicates"]
    assert shared not in kept["repeated passages"][2001] and kept["repeated passages"][1] == good[1][1]
    assert set(docs.columns) == {"doc_id", "tokens", "n_tokens", "decoded"} and docs.where("n_tokens > 0").count() > 300


def test_passages_are_measured_in_words(spark, scratch):
    few, letters = prose(1, 50), " ".join("abcdefghijklmnopqrstuvwxyz"[k * k % 26] for k in range(51))
    rows = [(k, f"{prose(10 + k, 30)} {few} {prose(20 + k, 30)} {letters} {prose(30 + k, 30)}", "en", "a", 0) for k in range(2)]
    cut = pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, SCHEMA), scratch)
    assert {r.doc_id: r.text for r in cut.collect()} == {r[0]: r[1].replace(letters, "") for r in rows}
