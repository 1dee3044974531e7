"""Each text operator against a plain version of itself, an exact round trip or held-out labels, with odd rows."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from martwright.llm import bpe, exact_dedup, fingerprints, language, mixing, order, pages, quality, queries, simhash, substring_dedup, toxicity
from martwright.llm.components import components
from martwright.llm.text import n_words

ID, TEXT = "doc_id long", "text string"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("na", "so", "vi", "du", "pe", "")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random ones, copies, near copies, a shared passage, and odd ones."""
    rows = [prose(k, 30 + 13 * k) for k in range(30)]
    rows += [rows[3], rows[3].replace(" ", "\n "), rows[20] + " end", rows[5] + " " + prose(99, 70), prose(98, 20) + " " + prose(99, 70)]
    return rows + [None, "", " \t ", "é", "x" * 5000, " " * 300, prose(7, 3000), "don't 'stop'    me\n\n\nnow  ", rows[9], rows[9]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns named like the operators' own are part of the input; one id is NULL, and the last two rows are the same."""
    ids = [*range(len(texts) - 3), None, 900, 900]
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 4}" if i != 6 else None, 1) for i, t in zip(ids, texts)],
                                 f"{ID}, {TEXT}, source string, size int").repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], f"{ID}, {TEXT}, source string, size int")


def mixed(df):
    return mixing.mix_sources(df, F.col("source"), n_words(F.col("text")), [F.col("doc_id"), F.col("text")], shards=4)


def test_mix_meets_targets(docs, texts):
    found = mixed(docs).select("row.source", "row.text", "size", "source_size", "target", "taken", "copies").collect()
    assert len(found) == len(texts)
    total = {}
    for row in found:
        assert row["size"] == len((row["text"] or "").encode().split()) and row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
        total.setdefault(row["source"], [row["source_size"], row["target"], 0, 0])
        total[row["source"]][2] += row["taken"]
        total[row["source"]][3] = max(total[row["source"]][3], row["size"])
    names = sorted(total, key=lambda s: (s is None, s))
    weights = dict(zip(names, [1, 2, 3] * 3))
    assert sum(t[1] for t in total.values()) == pytest.approx(sum(t[0] for t in total.values()))
    rates = {s: t[1] / weights[s] for s, t in total.items() if t[1] < 3 * t[0]}
    assert max(rates.values()) == pytest.approx(min(rates.values()))
    assert all(t[1] <= weights[s] * max(rates.values()) + 1e-6 for s, t in total.items())
    assert all(abs(taken - target) <= largest / 2 + 1 for _, target, taken, largest in total.values())


def test_mix_rows_repeat_and_agree(docs, nothing):
    once, again = [sorted(map(str, mixing.mixed_rows(mixed(docs)).collect())) for _ in range(2)]
    assert once == again and len(once) == mixed(docs).agg(F.sum("copies")).first()[0]
    assert mixing.mixed_rows(mixed(nothing)).columns == nothing.columns and mixed(nothing).count() == 0


def test_exact_copies(docs, texts, nothing):
    found = exact_dedup.resolve_copies(docs, F.col("doc_id"), F.col("text")).collect()
    groups = {}
    for row in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", row["text"] or ""), []).append(row["doc_id"])
    want = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    assert len(found) == len(texts) and {row["text_sha256"] for row in found} == set(want)
    for row in found:
        ids = want[row["text_sha256"]]
        assert row["group_size"] == len(ids) and row["keep_id"] == min((i for i in ids if i is not None), default=None)
    assert sum(row["kept"] for row in found) == len(want)
    kept = [row for row in found if row["kept"]]
    keepers = docs.sparkSession.createDataFrame([(r["keep_id"], r["text_sha256"]) for r in kept], "doc_id long, text_key string")
    rest = exact_dedup.keep_rows(docs, F.col("doc_id"), exact_dedup.text_hash(F.col("text")), keepers)
    assert rest.columns == docs.columns and rest.count() == len(want)
    assert exact_dedup.resolve_copies(nothing, F.col("doc_id"), F.col("text")).count() == 0


def plain_simhash(text):
    words = [w.lower() for w in (text or "").encode().split()]
    grams = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups(docs, nothing):
    found = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in simhash.near_groups(docs, F.col("doc_id"), F.col("text")).collect()}
    prints = [(r["doc_id"], plain_simhash(r["text"])) for r in docs.collect()]
    group = {p: p for _, p in prints}
    for _ in group:
        for a in group:
            group[a] = min(group[b] for b in group if (a ^ b).bit_count() <= 3)
    lowest = {}
    for i, p in prints:
        if i is not None:
            lowest[group[p]] = min(i, lowest.get(group[p], i))
    assert found == {(i, f"{p:016x}"): lowest.get(group[p]) for i, p in prints}
    assert simhash.near_groups(nothing, F.col("doc_id"), F.col("text")).count() == 0


def test_near_copies_with_missing_and_repeated_ids(spark):
    """Made-up texts: four unlike ones without ids of their own, and a copy of one."""
    rows = [(None, prose(1, 200)), (None, prose(2, 200)), (7, prose(3, 200)), (7, prose(4, 200)), (8, prose(3, 200))]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, f"{ID}, {TEXT}"), "").collect()
    assert sorted(map(str, kept)) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in rows[:4])


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 150)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)} | {150: 150, 200: 150}


def test_repeated_passages(docs, nothing):
    found = sorted(map(tuple, substring_dedup.remove_repeats(docs, F.col("doc_id"), F.col("text"), bitmap_rows=2).collect()), key=str)
    rows = [(r["doc_id"], (r["text"] or "").encode().split()) for r in docs.collect()]
    first, want = {}, []
    for i, words in rows:
        for k in range(len(words) - 49 if i is not None else 0):
            window = tuple(words[k:k + 50])
            first[window] = min(i, first.get(window, i))
    for i, words in rows:
        gone = set()
        for k in range(len(words) - 49 if i is not None else 0):
            if first[tuple(words[k:k + 50])] < i:
                gone |= set(range(k, k + 50))
        want.append((i, len(words), len(gone), " ".join(w.decode() for k, w in enumerate(words) if k not in gone)))
    assert found == sorted(want, key=str) and sum(n for _, _, n, _ in found) > 200
    assert substring_dedup.remove_repeats(nothing, F.col("doc_id"), F.col("text")).count() == 0


@pytest.mark.parametrize("chunk,overlap", [(65_536, 1_024), (200, 60)])
def test_bpe_as_a_whole(spark, docs, nothing, chunk, overlap):
    known = bpe.Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = bpe.decode(bpe.encode(docs, F.col("doc_id"), F.col("text"), known, chunk=chunk, overlap=overlap), known).collect()
    plain = known.load()
    want = [(r["doc_id"], np.array(plain.encode_ordinary(r["text"] or ""), "<u4").tobytes(), (r["text"] or "").encode()) for r in docs.collect()]
    assert sorted(((r["doc_id"], bytes(r["ids"]), bytes(r["decoded"])) for r in found), key=str) == sorted(want, key=str)
    assert bpe.encode(nothing, F.col("doc_id"), F.col("text"), known).count() == 0


def test_language_by_words_and_pieces(spark, nothing):
    """Two made-up languages; half of the words to judge are new."""
    def text(k, lang):
        rng = random.Random(k)
        parts = (["sha", "tion", "the", "ing"], ["ßen", "keit", "über", "sch"])[lang]
        return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(12))

    known = spark.createDataFrame([(k, text(k, k % 2), "ab"[k % 2]) for k in range(60)], f"{ID}, {TEXT}, lang string")
    model = language.train(known, F.col("doc_id"), F.col("text"), F.col("lang"))
    fresh = spark.createDataFrame([(k, text(k + 1000, k % 2)) for k in range(40)] + [(50, None), (51, "12 34 !"), (52, "²")], f"{ID}, {TEXT}")
    found = {r["doc_id"]: r for r in language.identify(fresh, F.col("doc_id"), F.col("text"), model).collect()}
    assert [found[k]["lang_pred"] for k in range(40)] == ["a", "b"] * 20
    assert {found[k]["lang_pred"] for k in (50, 51, 52)} == {"und"} and all(0 <= r["score"] <= 1 for r in found.values())
    empty = language.train(nothing.withColumn("lang", F.lit("a")), F.col("doc_id"), F.col("text"), F.col("lang"))
    assert {r["lang_pred"] for r in language.identify(fresh, F.col("doc_id"), F.col("text"), empty).collect()} == {"und"}


def test_toxicity_on_held_out_texts(spark):
    """Made-up texts; those that say "zwurk" are labelled toxic."""
    made = [prose(k, 60) + (" zwurk" if k % 5 == 0 else "") + " " + prose(-k, 30) for k in range(400)]
    model = toxicity.fit(made[:300], [int(k % 5 == 0) for k in range(300)])
    df = spark.createDataFrame(list(enumerate([*made[300:], None, ""])), f"{ID}, {TEXT}")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(df, F.col("doc_id"), F.col("text"), model).collect()}
    assert all((scores[k] >= 0.3) == ((k + 300) % 5 == 0) for k in range(100)) and 0 <= scores[100] == scores[101] < 0.3
    assert toxicity.fit([], []).scores(["a"])[0] < 0.3 < toxicity.fit(["a"], [1]).scores(["b"])[0]


def test_toxicity_by_repeated_words():
    """Made-up texts; all say "zwurk", and those that repeat it are labelled toxic."""
    made = [" zwurk ".join(prose(1000 * k + part, 15) for part in range(6 if k % 5 == 0 else 2)) + " " + prose(-k, 15 if k % 5 == 0 else 75)
            for k in range(400)]
    model = toxicity.fit(made[:300], [int(k % 5 == 0) for k in range(300)])
    assert [s >= 0.3 for s in model.scores(made[300:])] == [k % 5 == 0 for k in range(300, 400)]


def test_quality_on_held_out_texts(spark):
    """Made-up texts; one bad passage in capitals makes a text a bad one."""
    made = [prose(k, 200) + (" " + prose(k + 1, 60).upper() + " " if k % 3 == 0 else " ") + prose(-k, 100) for k in range(240)]
    model = quality.fit(made[:180], [int(k % 3 != 0) for k in range(180)])
    df = spark.createDataFrame(list(enumerate([*made[180:], None, ""])), f"{ID}, {TEXT}")
    score = quality.quality_score(spark, model)
    scores = {r["doc_id"]: r["s"] for r in df.select("doc_id", score("text").alias("s")).collect()}
    assert sum((scores[k] >= 0.7) == ((k + 180) % 3 != 0) for k in range(60)) >= 57 and 0 <= scores[60] == scores[61] <= 1
    assert quality.fit([], []).scores(["a"])[0] == 0.5


def test_fingerprints():
    made = [prose(k, 400) for k in range(20)] + ["", "a"]
    prints = fingerprints.fingerprints(made)
    assert prints == [fingerprints.fingerprints([t])[0] for t in made] and prints[-2] == ""
    edited = fingerprints.fingerprints([t[:len(t) - len(t) // 2] + u[:len(t) // 2] for t, u in zip(made, made[1:20])])
    near = [fingerprints.likeness(a, b) for a, b in zip(prints, edited)]
    far = [fingerprints.likeness(a, b) for a, b in zip(prints, prints[1:20])]
    assert min(near) > 0.4 > 0.3 > max(far) and fingerprints.likeness("", "") == 1 and fingerprints.likeness("", "ab") == 0
    ends = fingerprints.fingerprints([t[:-5] + "other" for t in made[:20]])
    assert all(fingerprints.bands(a) & fingerprints.bands(b) for a, b in zip(prints, ends))


def test_bands_of_texts_that_differ_in_their_first_stretch():
    size, rest = fingerprints.STRETCH, prose(50, 9000)
    one, other, unlike = fingerprints.fingerprints([prose(k, 9000)[:size] + t for k, t in ((51, rest), (52, rest), (53, prose(54, 9000)))])
    assert fingerprints.bands(one) & fingerprints.bands(other) and not fingerprints.bands(one) & fingerprints.bands(unlike)


def test_rows_are_followed_by_the_next(docs, nothing):
    parts = order.followed(docs, F.col("doc_id"), F.col("text")).withColumn("part", F.spark_partition_id()).collect()
    after = {(a["doc_id"], a["text"]): b["doc_id"] for a, b in zip(parts, parts[1:]) if not a["guest"] and a["part"] == b["part"]}
    ids = sorted((r["doc_id"] for r in docs.collect()), key=lambda i: (i is None, i))
    assert sum(not r["guest"] for r in parts) == len(ids)
    assert all(b == ids[(ids.index(a[0]) + 1) % len(ids)] for a, b in after.items() if a[0] not in (900, None)) and after[(None, None)] == 0 if (
        None, None) in after else True
    assert order.followed(nothing, F.col("doc_id"), F.col("text")).count() == 0


def test_main_text_without_article_elements(spark):
    """Made-up pages of one host whose articles stand in plain divisions."""
    page = ("<html><body><div id=top>Our site</div><div class='menu'>a b</div><div class=content><h2>Title {0}</h2><div><p>Text &lt;{1}&gt; of"
            " <b>page</b>\n {0}<p>and  more {1}</div><p>Written by us</p></div><div class='comments'><p>reader {0}</p></div><script>x('</p>')</script>")
    rows = [(k, "http://a.example/x", page.format(k, k * 7)) for k in range(6)] + [(7, "http://a.example/y", None), (8, None, "plain &amp; simple"), (9, "b", "")]
    found = {r["page_id"]: r["text"] for r in pages.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string"), F.col("page_id"), F.col("url"), F.col("html")).collect()}
    assert [found[k] for k in range(6)] == [f"Title {k}\nText <{k * 7}> of page {k}\nand more {k * 7}" for k in range(6)]
    assert (found[7], found[8], found[9]) == ("", "plain & simple", "")


def test_template_text_is_on_nearly_all_pages_of_a_host(spark):
    """Made-up pages: hosts of three with a line on every page, and hosts of eight with a paragraph on six."""
    def page(k, text):
        return f"<html><body><div><p>{prose(k, 60)}</p><section>{text}</section><p>{prose(-k - 1, 40)}</p></div></body></html>"

    rows = [(k, f"http://few{k // 3}.example/{k}", page(k, "Read more every day")) for k in range(60)]
    rows += [(k, f"http://many{k // 8}.example/{k}", page(k, "A shared part" if k % 8 < 6 else prose(k, 3))) for k in range(800, 1120)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    found = {r["page_id"]: r["text"] for r in pages.extract(df, F.col("page_id"), F.col("url"), F.col("html")).collect()}
    assert len(found) == len(rows) and all(prose(k, 60) in text for k, text in found.items())
    assert not [k for k in range(60) if "Read more" in found[k]]
    assert all(("A shared part" in found[k]) == (k % 8 < 6) for k in range(800, 1120))


def test_tree_matching_keeps_order():
    one, other = pages.parse("<div><ul><li>a</ul><h1>t</h1><table></table></div>"), pages.parse("<div><h1>t</h1><ul><li>b</ul><table></table></div>")
    size, pairs = pages.align(one, other)
    assert size == 5 and [a.tag for a, _ in pairs].count("ul") == 1 and all(a.label == b.label for a, b in pairs)


def test_ids_beside_a_missing_one(spark, tmp_path):
    """Made-up ids that a floating-point number can't hold."""
    ids = [None, 2**53 + 1, 2**60 + 7, 5]
    rows = spark.createDataFrame([(i, prose(k, 80)) for k, i in enumerate(ids)], f"{ID}, {TEXT}").coalesce(1)
    doc_id, text = F.col("doc_id"), F.col("text")
    known = bpe.Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    learned = language.train(rows.withColumn("lang", F.lit("a")), doc_id, text, F.col("lang"))
    html = rows.withColumn("text", F.concat(F.lit("<p>"), text))
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    for found in (bpe.decode(bpe.encode(rows, doc_id, text, known, chunk=100, overlap=60), known), language.identify(rows, doc_id, text, learned),
                  toxicity.score_toxicity(rows, doc_id, text, toxicity.fit(["a"], [1])), simhash.fingerprints(rows, doc_id, text),
                  substring_dedup.remove_repeats(rows, doc_id, text), pages.extract(html, doc_id, F.lit("http://a.example"), text),
                  queries.edit_fingerprints(spark, str(tmp_path))):
        assert sorted((r[0] for r in found.collect()), key=str) == sorted(ids, key=str)


def test_a_rare_language_keeps_its_words(spark):
    """Two made-up languages, one of them on a single row."""
    rows = [(k, " ".join(f"da{chr(97 + j % 26)}{chr(97 + k)}" for j in range(60)), "big") for k in range(20)] + [(99, "zuzu zozo", "rare")]
    model = language.train(spark.createDataFrame(rows, f"{ID}, {TEXT}, lang string"), F.col("doc_id"), F.col("text"), F.col("lang"), words=50)
    found = language.identify(spark.createDataFrame([(1, "zozo")], f"{ID}, {TEXT}"), F.col("doc_id"), F.col("text"), model)
    assert found.first()["lang_pred"] == "rare"


def test_one_row_of_each_text(spark, docs, texts, nothing):
    """Also with a column of maps, which have no order."""
    mapped = docs.withColumn("more", F.create_map(F.lit("k"), "source"))
    found = corpus_pipeline.drop_copies(spark, mapped, "")
    want = {}
    for row in sorted(docs.collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"])):
        want.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", row["text"] or ""), row["doc_id"])
    assert found.columns == mapped.columns and sorted(map(str, want.values())) == sorted(str(r["doc_id"]) for r in found.collect())
    assert corpus_pipeline.drop_near_copies(spark, mapped, "").count() < found.count()
    assert corpus_pipeline.drop_copies(spark, nothing, "").count() == 0
