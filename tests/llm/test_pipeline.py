"""The corpus pipeline on a few documents with one planted case per stage."""

import random

import corpus_pipeline
from retentio.sources.storage import materialise


def test_each_stage_removes_its_own_case(spark, tmp_path):
    chance = random.Random(4)
    word = lambda: "".join(chance.choice("aeiourstln") for _ in range(chance.randrange(2, 8)))
    text = lambda lines: "\n".join(" ".join(word() for _ in range(30)) for _ in range(lines))
    item, passage = text(1), text(2)
    texts = {i: text(20) for i in range(30)}
    texts |= {40: None, 41: "12 34", 42: text(20) + "\n" + item, 43: text(3) + "\n" + passage, 44: passage + "\n" + text(3)}
    texts |= {50: texts[0].replace("\n", " "), 51: texts[1].replace("\n", " ") + " end"}
    docs = spark.createDataFrame([(i, t, "xx", "s", 0) for i, t in texts.items()], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(texts) - {40, 41, 42, 50, 51}
    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = materialise(stage(spark, kept, str(tmp_path)))
        assert kept.columns == docs.columns, name
    assert {r.text for r in kept.where("doc_id = 44").collect()} == {texts[44].removeprefix(passage + "\n")}


def test_near_duplicates_without_an_id_stay(spark, tmp_path):
    rows = [(None, "a b c d"), (None, "e f g h"), (3, "a b c d"), (3, "a b c d"), (5, "a b c d"), (6, "e f g h"), (6, "a b c d"), (7, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 0, 3, 3, 6, 6, 7]
