"""Disk that the training-data pipeline holds while it runs. All texts are made up."""

from __future__ import annotations

from pathlib import Path

import corpus_pipeline


def test_shuffle_files_of_a_stage_are_gone_when_it_ends(spark, tmp_path, monkeypatch):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    folders = [Path(folder) for folder in manager.localDirsString()]

    def shuffle_files() -> set[Path]:
        return {file for folder in folders for file in folder.rglob("shuffle_*.data")}

    docs = spark.range(400).selectExpr("id as doc_id", "concat('made up text ', id % 300) as text", "'web' as source")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    before, left = shuffle_files(), []

    def look(spark, docs, folder):
        left.extend(shuffle_files() - before)
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("exact copies", corpus_pipeline.drop_exact_copies), ("look", look)])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 300
    assert not left
