"""Every stage works on what the one before it kept."""

from __future__ import annotations

import corpus_pipeline

from .conftest import ODD_TEXTS, make_docs, prose


def test_stages_in_turn(spark, tmp_path):
    clean = [prose(i, 80) for i in range(40)]
    texts = [*clean, *clean[:5], *(t + " end" for t in clean[5:9]), *("you stupid idiot, pathetic loser " + prose(i, 40) for i in range(50, 70)), *ODD_TEXTS]
    docs = make_docs(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    toxic = range(49, 69)
    spark.createDataFrame([(i, int(i in toxic)) for i in range(69)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in out}
    assert out and all(r.round_trip for r in out)
    assert not ids & set(toxic) and not ids & set(range(5)), "toxic texts and the earlier of equal texts go"
    assert ids <= set(range(len(texts)))
