import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from chartflow.llm import jaccard

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, hit string"


@pytest.fixture()
def docs(rows):
    return lambda texts, lang="en": rows(SCHEMA, [(i, t, lang, "web", len(t or ""), "clash", "clash") for i, t in texts])


def kept(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_documents_without_any_language_label_stay(spark, rows):
    docs = rows("doc_id long, text string, lang string", [(1, "some words", None), (2, "12 !?", None), (3, "", None), (4, None, None), (5, "é", None)])
    assert {r.doc_id for r in corpus_pipeline.keep_identified(spark, docs, "").collect()} == {1, 5}
    labelled = docs.union(rows("doc_id long, text string, lang string", [(6, "more words", "en")]))
    assert {r.doc_id for r in corpus_pipeline.keep_identified(spark, labelled, "").collect()} == {1, 5, 6}


def test_repeated_lines_leave_no_blank_text(spark, docs, words):
    lines = [" ".join(words[i : i + 9]) for i in range(0, 90, 9)]
    passage = "\n".join(lines[:4])
    given = docs([(1, passage), (2, f"\n\n{passage}\n "), (3, f"{passage}\n{lines[7]}"), (4, None), (5, " \n"), (6, lines[8])])
    left = corpus_pipeline.remove_repeated_lines(spark, given, "")
    assert left.columns == given.columns
    assert kept(left) == {1: passage, 3: lines[7], 4: None, 5: " \n", 6: lines[8]}
    assert {r.doc_id: r.n_chars for r in left.collect()}[3] == len(lines[7])


def test_one_of_near_duplicates_stays(spark, docs, words):
    text = " ".join(words[:80])
    given = docs([(7, text), (3, text), (9, text + " more"), (4, " ".join(words[100:180])), (5, None), (6, ""), (None, "x"), (None, None)])
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, given, "")
    assert left.columns == given.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["3", "4", "5", "6", "None", "None"]


@pytest.fixture()
def folder(spark, docs, words, work_dir):
    """A corpus made up for the test: copies, near copies, a benchmark passage, blank and long texts."""
    question = " ".join(words[500:520])
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    own = [" ".join(words[i : i + 60]) for i in range(600, 1800, 60)]
    texts = [*own, own[0], f"{own[1]} extra", f"{own[2]}\n{own[3]}", f"Now {question} then", None, "", "12", " ".join(words * 3)]
    docs(list(enumerate(texts, 1))).write.parquet(f"{work_dir}/documents.parquet")
    return work_dir, texts


def test_contaminated_documents_go(spark, folder):
    path, texts = folder
    left = corpus_pipeline.drop_contaminated(spark, spark.read.parquet(f"{path}/documents.parquet"), path)
    assert set(range(1, len(texts) + 1)) - kept(left).keys() == {24}


def test_packed_documents_are_the_tokenizers(spark, docs):
    texts = {1: "Some words.", 2: None, 3: "more " * 5000}
    tokenizer, found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), defaultdict(list)
    for r in corpus_pipeline.pack(spark, docs(texts.items()), "").collect():
        found[r.doc_id].append((r.start, r.length, r.ids_crc32))
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert sorted(found[i]) == [(a, len(ids[a : a + 4096]), zlib.crc32(ids[a : a + 4096].tobytes())) for a in range(0, len(ids), 4096)]


def test_whole_run(spark, folder):
    path, texts = folder
    packed = {r.doc_id for r in corpus_pipeline.run(spark, path).select("doc_id").distinct().collect()}
    # Gone: the copy, the near copy, the two joined texts, the benchmark passage, and the texts without a letter.
    assert packed == set(range(1, len(texts) + 1)) - {21, 22, 23, 24, 25, 26, 27}
    docs = spark.read.parquet(f"{path}/documents.parquet")
    copies = {r.doc_id for r in jaccard.near_duplicates(docs).where("doc_id <> component_id").collect()}
    assert copies and not copies & packed
