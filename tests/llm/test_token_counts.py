import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarry.llm import token_counts as tc
from tests.conftest import data_dir, data_root

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), tc.TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(PATH)


def plain(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*"ab1é! '\n\t\xa0\x1c\u3000漢s", "<|endoftext|>", "  ", " a", "'s"]), max_size=30))
def test_pieces_count_as_the_whole_text(parts):
    text = "".join(parts)
    assert tc.count_tokens([text], tc._lengths(PATH, 50)) == [plain(TOKENIZER, text)]


def test_documents_count_as_encoded_whole(spark):
    for folder in (data_dir(), f"{data_root()}/odd"):
        docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()[:250]
        frame = spark.createDataFrame(docs, "doc_id long, text string")
        expected = [(d.doc_id, len((d.text or "").encode()), plain(TOKENIZER, d.text)) for d in docs]
        got = tc.token_counts(frame, PATH).collect()
        assert sorted(((r.doc_id, r.n_bytes, r.n_tokens) for r in got), key=str) == sorted(expected, key=str)
        assert all(r.over_limit == (r.n_tokens > 512) for r in got)


def test_odd_rows(spark):
    # Invented texts: none, empty, one very long word, a very long text, a special string.
    texts = [None, "", "ab" * 3000, "some words " * 40_000, "x <|endoftext|> y"]
    frame = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r.n_tokens for r in tc.token_counts(frame, PATH).collect()}
    assert got == {i: plain(TOKENIZER, t) for i, t in enumerate(texts)}
    assert tc.token_counts(frame.limit(0), PATH).count() == 0
    assert tc.document_token_counts(spark, data_dir()).columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
