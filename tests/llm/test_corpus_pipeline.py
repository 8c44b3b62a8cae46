import corpus_pipeline as cp
from quarry.llm.surrogates import find_entities
from tests.conftest import data_dir, data_root


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    for folder in (data_dir("sf0.01"), f"{data_root()}/odd"):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        columns = docs.columns
        sizes = [docs.count()]
        for i, (_, stage) in enumerate(cp.STAGES):
            path = str(tmp_path / f"{sizes[0]}-{'odd' in folder}-{i}")
            stage(spark, docs, folder).write.parquet(path)
            docs = spark.read.parquet(path)
            sizes.append(docs.count())
            if i < 4:
                assert docs.columns == columns
            if i == 3:
                assert all(r.n_chars is None or r.n_chars == len(r.text) for r in docs.collect())
                texts = {r.text for r in docs.collect()}
                ids = docs.select("doc_id").distinct().count()
        assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > 300
        assert docs.select("doc_id").distinct().count() == ids
        assert not {e[3] for t in texts for e in find_entities(t)} & {
            e[3] for r in spark.read.parquet(f"{folder}/documents.parquet").collect() for e in find_entities(r.text)}
