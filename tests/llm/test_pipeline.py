"""The corpus pipeline: every stage acts on what the one before it kept."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_models import insults
from tests.llm.texts import ODD_TEXTS, prose


def test_stages_drop_and_redact(spark, tmp_path):
    passage = prose(900, 60, 5000)
    texts = [prose(i, 150, 3000) + (insults(i) if i % 4 == 0 else "") for i in range(240)]
    texts += [texts[1], texts[1] + " x", passage, "write jo@mail.example.com " + prose(901, 90)] + ODD_TEXTS
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    toxic, near, clean, safe = kept.values()
    assert set(range(len(texts))) - set(toxic) == set(range(0, 240, 4))
    assert {1, 242, 243} <= set(near) and not {240, 241} & set(near)
    assert set(near) - set(clean) == {242}
    assert set(safe) == set(clean) and safe[243].startswith("write [EMAIL] ")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(safe)
