"""Token counts, ranked search and collocations, each against a plain version of itself."""

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from martwright.llm import collocations, lexical_search, queries, token_counts

#: Made-up texts with odd ones among them.
ODD = [None, "", " ", "\t\n", "a", "  two  gaps ", "▁sign▁", "<s> </s> <unk>", "naïve café — 日本語 テスト", "x" * 3000, " " * 500, "a\x00b", "ß" * 70,
       "line\nbreaks\r\nand\ttabs", "😀 👩‍👩‍👧"]


def made_up(seed, n, sizes=(1, 60)):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(60)]
    ends = [" "] * 12 + ["  ", ", ", ". ", "\n", "\t", "-"]
    return ["".join(rng.choice(words[:rng.randint(1, 60)]).title() + rng.choice(ends) for _ in range(rng.randint(*sizes))) for _ in range(n)]


def table(spark, texts):
    """Two rows are repeated and one has no id; ``text_key`` and ``query`` are columns of the input's own."""
    rows = [(k if k != 3 else None, t, ("en", "de", None)[k % 3], 1, True) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-2:], "doc_id long, text string, lang string, query int, text_key boolean").repartition(3)


def test_token_counts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, made_up(1, 200) + ODD)
    plain = SentencePieceProcessor(model_file=path)
    for remembered, entries in ((200_000, 50_000), (2, 3)):
        count = token_counts.token_count(spark, path, docs, F.col("text"), sample=50, entries=entries, remembered=remembered)
        for row in docs.select("text", count("text").alias("n")).collect():
            assert row["n"] == len(plain.encode(row["text"] or "")), row["text"]
    assert token_counts.token_count(spark, path, docs.limit(0), F.col("text"))("text") is not None
    assert docs.limit(0).select(count("text")).count() == 0


def test_pre_tokens_of_long_texts(monkeypatch):
    texts = [t for t in made_up(2, 50) + ODD if t]
    whole = [list(token_counts.pre_tokens(t)) for t in texts]
    monkeypatch.setattr(token_counts, "LONG_TEXT", 1)
    assert [list(token_counts.pre_tokens(t)) for t in texts] == whole


def plain_search(docs, items, top):
    cut = lambda t: [w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]
    found = [(i, Counter(cut(t))) for i, t in docs]
    n, total = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    df = Counter(t for _, c in found for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, held in found:
            m = 100 - 25 + 25 * held.total() * n // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * held[t] // (1000 * held[t] + 12 * m)) for t in cut(text) if held[t])
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out |= {(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:top], 1)}
    return out


@pytest.mark.parametrize("together", [1_000, 4])
def test_search_as_item_by_item(spark, monkeypatch, together):
    docs = table(spark, made_up(3, 300) + ODD)
    asked = made_up(3, 12, (3, 25)) + [None, "", "zzz", "Café café", "  ,"]
    items = spark.createDataFrame(list(enumerate(asked)) + [(0, asked[0])], "item_id int, text string")
    found = lexical_search.search(docs, F.col("doc_id"), F.col("text"), items, F.col("item_id"), F.col("text"), top=7, together=together)
    want = plain_search([(r["doc_id"], r["text"]) for r in docs.collect()], list(enumerate(asked)), 7)
    assert {tuple(r) for r in found.collect()} == want and len(want) > 80
    assert lexical_search.search(docs.limit(0), F.col("doc_id"), F.col("text"), items, F.col("item_id"), F.col("text")).count() == 0
    assert lexical_search.search(docs, F.col("doc_id"), F.col("text"), items.limit(0), F.col("item_id"), F.col("text")).count() == 0


def test_queries_share_sums():
    plan = lexical_search.share([[b"a", b"b", b"c"], [b"b", b"a", b"d"], [b"a", b"a", b"b"], [], [b"e"]])
    assert plan.sets == 3 and len(set(plan.start[:3])) == 1  # the empty set, one term, and both
    import numpy as np
    weighed = np.array([[1], [10], [100], [1000], [10_000], [0]])
    assert plan.scores(weighed)[:, 0].tolist() == [111, 1011, 12, 0, 10_000]


def test_best_documents_survive_pruning():
    import numpy as np
    import pyarrow as pa
    rng, best = np.random.default_rng(1), lexical_search._Best(3, 5)
    scores = rng.integers(0, 40, (3, 60_000))
    for k in range(0, 60_000, 1000):
        best.add(scores[:, k:k + 1000], pa.array(range(k, k + 1000)))
    for query in range(3):
        want = sorted((-s, i) for i, s in enumerate(scores[query]))[:5]
        rows = best.prune()
        assert [(s, i) for q, s, _, i in rows.T.tolist() if q == query] == want


def plain_collocations(rows, least, top, absorbed=50, longest=3):
    f, n = Counter(), Counter()
    for text, lang in rows:
        low = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split("[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[k:k + size])) for size in range(1, longest + 1) for k in range(len(words) - size + 1))
    out = {}
    for (lang, words), a in f.items():
        if len(words) == 1 or a < least:
            continue
        score, _, l, r = min((10**6 * a * a // (f[lang, words[:k]] * f[lang, words[k:]]), k, f[lang, words[:k]], f[lang, words[k:]])
                             for k in range(1, len(words)))
        out[lang, words] = (-score, -a, " ".join(words).encode(), l, r)
    for (lang, words), a in f.items():
        if a >= least:
            for size in range(2, len(words)):
                for k in range(len(words) - size + 1):
                    if 100 * a >= absorbed * f[lang, words[k:k + size]]:
                        out.pop((lang, words[k:k + size]), None)
    found = set()
    for lang in n:
        best = sorted(v for (of, _), v in out.items() if of == lang)[:top]
        found |= {(lang, k, p.decode(), -a, l, r, n[lang], -s) for k, (s, a, p, l, r) in enumerate(best, 1)}
    return found


@pytest.mark.parametrize("longest", [3, 4])
def test_collocations_as_plain_counts(spark, longest):
    docs = table(spark, made_up(5, 400) + ["strong  Tea, strong tea\tin. strong tea in"] * 6 + ODD)
    found = {tuple(r) for r in collocations.collocations(docs, F.col("text"), F.col("lang"), least=4, top=150, longest=longest).collect()}
    want = plain_collocations([(r["text"], r["lang"]) for r in docs.collect()], 4, 150, longest=longest)
    assert found == want and len(want) > 200 and any("strong tea" in r[2] for r in want)
    assert collocations.collocations(docs.limit(0), F.col("text"), F.col("lang")).count() == 0


def test_equal_fingerprints_of_unlike_phrases(spark, monkeypatch):
    """All phrases of equal length share a fingerprint here, so only the texts tell them apart."""
    docs = table(spark, made_up(6, 60))
    rows = [(r["text"], r["lang"]) for r in docs.collect()]
    parts = [(re.sub(b"  +", b" ", (t or "").encode().translate(collocations.FOLDED)), lang or "und") for t, lang in rows]
    block = collocations._block(parts)
    at = collocations._possible(block, 1, [])
    other = at[::-1]
    want = [(block.phrase(a, 1), block.lang[a]) != (block.phrase(b, 1), block.lang[b]) for a, b in zip(at, other)]
    assert block.differs(at, other, 1).tolist() == want and any(want) and not all(want)


def test_texts_in_slices(monkeypatch):
    monkeypatch.setattr(collocations, "STEP_BYTES", 20)
    texts = [b"a b c\n" * 30, b"no end " * 20, b"", b"short"]
    for text in texts:
        parts = list(collocations._slices(text))
        assert b"".join(parts) == text and all(p[:1] in (b"\n", text[:1]) for p in parts)
    assert len(list(collocations._slices(texts[0]))) > 5


def test_queries_over_a_folder(spark, tmp_path):
    docs = table(spark, made_up(7, 120) + ODD)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "Abc ab"), (2, made_up(7, 1)[0])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    sizes = queries.document_tokens(spark, str(tmp_path), limit=10).collect()
    assert len(sizes) == docs.count() and all(r["over_limit"] == (r["n_tokens"] > 10) for r in sizes)
    assert sorted(r["n_bytes"] for r in sizes) == sorted(len((r["text"] or "").encode()) for r in docs.collect())
    assert queries.benchmark_matches(spark, str(tmp_path)).columns == ["item_id", "rank", "doc_id", "score"]
    assert queries.phrase_collocations(spark, str(tmp_path)).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
