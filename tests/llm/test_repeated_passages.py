import pytest

from skyledger.llm.repeated_passages import remove_repeated_passages
from tests.llm.builders import DOCS, corpus, varied, words


def brute(texts, n):
    first = {}
    for i, t in enumerate(texts):
        w = words(t)
        for k in range(len(w) - n + 1):
            first.setdefault(tuple(w[k : k + n]), i)
    out = {}
    for i, t in enumerate(texts):
        w = words(t)
        gone = {k + j for k in range(len(w) - n + 1) if first[tuple(w[k : k + n])] < i for j in range(n)}
        out[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


@pytest.mark.parametrize("n", [5, 13])
def test_equals_search_of_all_windows(spark, n):
    texts = varied(5)
    rows = remove_repeated_passages(corpus(spark, texts), n).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == brute(texts, n)
    assert all(sum(s.end - s.start for s in r.repeats) == r.n_removed for r in rows)


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(map(str, range(20)))
    docs = corpus(spark, [text, "x " + text])
    rows = sorted((r.doc_id, r.n_removed, r.kept_text) for r in remove_repeated_passages(docs.union(docs)).collect())
    assert rows == [(0, 0, text), (0, 0, text), (1, 20, "x"), (1, 20, "x")]
    assert remove_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0
