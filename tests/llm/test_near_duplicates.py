from skyledger.llm.components import connected_components
from skyledger.llm.near_duplicates import near_duplicates
from tests.llm.builders import DOCS, corpus, varied, words


def shingles(text, n=5):
    w = words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def classes(texts):
    sets = [shingles(t) for t in texts]
    least = list(range(len(texts)))

    def find(i):
        while least[i] != i:
            i = least[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                x, y = sorted((find(i), find(j)))
                least[y] = x
    return {(i, len(s), find(i)) for i, s in enumerate(sets)}


def test_classes_equal_all_pairs(spark):
    texts = varied(3, families=14, copies=14)
    found = near_duplicates(corpus(spark, texts)).collect()
    assert {tuple(r) for r in found} == classes(texts)


def test_repeated_rows_and_empty_table(spark):
    docs = corpus(spark, ["a b c d e f", None, "A B c d e f"])
    rows = sorted(map(tuple, near_duplicates(docs.union(docs)).collect()))
    assert rows == [(0, 2, 0), (0, 2, 0), (1, 0, 1), (1, 0, 1), (2, 2, 0), (2, 2, 0)]
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_long_chain_and_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(200, 260)]}
