"""The stages keep clean documents and act on what they find."""

import random

import corpus_pipeline
from reelcart.llm.tables import read_texts


def test_stages(spark, tables):
    documents = docs = read_texts(spark, tables, "documents")
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == documents.columns, name
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "stage")
        counts.append(docs.select("doc_id").distinct().count())
    assert counts == sorted(counts, reverse=True) and counts[0] < documents.count() and counts[-2] > counts[0] / 2
    assert docs.where("text IS NOT NULL AND n_chars <> char_length(text)").count() == 0


def test_no_documents(spark, tables):
    documents = read_texts(spark, tables, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents, tables).count() == 0


def small_documents(spark, texts):
    rows = [(i, t, "en", "made up", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def words(draw, n):
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(n))


def kept(frame):
    return {r.doc_id: r.text for r in frame.collect()}


def test_poor_documents_go_and_good_ones_stay(spark, tables):
    documents = read_texts(spark, tables, "documents")
    found = kept(corpus_pipeline.keep_good(spark, documents, tables))
    labels = documents.join(read_texts(spark, tables, "labels"), "doc_id").where("quality IS NOT NULL").select("doc_id", "quality").collect()
    right = [(r.doc_id in found) == (r.quality == 1) for r in labels]
    assert len(right) > 100 and sum(right) / len(right) > 0.95


def test_copies_go_and_other_documents_stay(spark, tables):
    draw = random.Random(1)
    texts = [words(draw, 200) for _ in range(20)]
    copies = [texts[0], texts[0] + " end", "start " + texts[1]]
    found = kept(corpus_pipeline.drop_near_duplicates(spark, small_documents(spark, [*texts, *copies, None]), tables))
    assert found == dict(enumerate(texts)) | {len(texts) + len(copies): None}


def test_shared_passages_go_and_the_text_around_them_stays(spark, tables):
    draw = random.Random(2)
    passage, texts = words(draw, 60), [words(draw, 80) for _ in range(10)]
    planted = [f"{t[:200]}{i}{passage}{i}{t[200:]}" if i < 3 else t for i, t in enumerate(texts)]
    found = kept(corpus_pipeline.remove_repeats(spark, small_documents(spark, planted), tables))
    for i, text in enumerate(texts):
        assert found[i] == (f"{text[:200]}{i}{i}{text[200:]}" if i < 3 else text)


def test_benchmark_passages_go_and_clean_documents_stay(spark, tables):
    draw = random.Random(3)
    item = max((r.text for r in read_texts(spark, tables, "benchmark").collect() if r.text), key=len)
    texts = [words(draw, 400) for _ in range(6)]
    planted = [f"{t} {item} {t[:300]}" if i < 3 else t for i, t in enumerate(texts)]
    found = kept(corpus_pipeline.remove_benchmark(spark, small_documents(spark, planted), tables))
    for i, text in enumerate(texts):
        assert found[i].startswith(text[:-20]) and item[:80] not in found[i]
        assert i < 3 or found[i] == text
