"""Each operator against a plain version, on a few texts made up for these tests."""

import math
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import context_tree, nearest, repeats, similar
from ledgerflow.llm.collection_bwt import suffix_order
from ledgerflow.llm.components import components
from ledgerflow.llm.context_tree import score_texts
from ledgerflow.llm.decontaminate import find_benchmark, remove_benchmark
from ledgerflow.llm.hilbert import hilbert_places, hilbert_shards
from ledgerflow.llm.language import identify_languages, learn_languages, train
from ledgerflow.llm.memory import frugal
from ledgerflow.llm.nearest import nearest_vectors
from ledgerflow.llm.repeats import mark_repeats, remove_repeats
from ledgerflow.llm.session import stored
from ledgerflow.llm.sentencepiece import decode_pieces, encode_pieces, read_model
from ledgerflow.llm.similar import drop_near_duplicates, near_duplicates
from ledgerflow.llm.simple8b import decode, encode
from ledgerflow.llm.token_files import WordTokenizer
from ledgerflow.llm.url_filter import judge_urls, labelled_urls

DOCS = "doc_id bigint, text string, n bigint, ids string, kept string, matches string"


def _texts():
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    passage = prose(30)
    texts = [None, "", " ", "one two", "One  two", "word", "日本語" * 40, "-" * 300, "-" * 200, *[prose(80) for _ in range(12)]]
    texts += [texts[9], texts[9], texts[10] + " end", texts[11].replace(" ", "\n"), prose(40) + " " + passage, passage + prose(3000), "x" + passage + "y"]
    return dict(enumerate(texts)), passage


TEXTS, PASSAGE = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 7, "a", "b", "c") for i, t in TEXTS.items()], DOCS).repartition(3).cache()


def _lines_of_rare_words(n):
    draw = random.Random(2)
    return [" ".join("".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(100)) for _ in range(n)]


def _peak(work):
    """What work() returns, and the most bytes that it held at once."""
    tracemalloc.start()
    try:
        return work(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def test_near_duplicate_groups(spark, docs):
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := _words(t)) else set() for i, t in TEXTS.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(group.values()))


def test_long_near_copies_with_bitmaps_of_two_sizes(spark):
    words = [f"w{i}" for i in range(4200)]
    texts = [" ".join(words[:4000]), " ".join(words), " ".join(words[:3000] + [f"x{i}" for i in range(1200)])]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {0: (3996, 0), 1: (4196, 0), 2: (4196, 2)}


def test_pairs_of_a_large_group_come_up_only_a_few_times(spark):
    # Made-up copies of one text, each with a word of its own.
    draw = random.Random(8)
    words = [f"w{i}" for i in range(150)]
    texts = [" ".join(f"x{draw.random()}" if i in own else w for i, w in enumerate(words)) for own in (draw.sample(range(150), 1) for _ in range(60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    described = similar._describe(docs, 80).select("n", F.col("doc_id").alias("doc"), F.col("doc_id").alias("component"), "bitmap", F.explode("first").alias("shingle"))
    made = Counter((r.a, r.b) for r in similar._meetings(described, 80).collect())
    assert len(made) > 1000 and sum(made.values()) < 3 * len(made)
    assert {r.component_id for r in near_duplicates(docs).collect()} == {0}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = dict(components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 120)} or found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


def test_repeated_passages(spark, docs):
    first, want = {}, {}
    for i, t in TEXTS.items():
        data = (t or "").encode()
        gone = set()
        for k in range(len(data) - 49):
            if first.setdefault(data[k : k + 50], i) < i:
                gone.update(range(k, k + 50))
        want[i] = (len(data), len(gone), len([k for k in gone if k - 1 not in gone]), bytes(b for k, b in enumerate(data) if k not in gone))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in mark_repeats(docs).collect()}
    assert found == want
    assert remove_repeats(docs).columns == docs.columns


def test_only_passages_with_different_surroundings_are_moved(spark, monkeypatch):
    draw = random.Random(5)
    other = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    copied, passage = other(400), other(200)
    texts = [copied, copied, other(90) + passage + other(90), other(90) + passage + other(90)]
    moved = []

    def watched(df, purpose):
        if "segment" in df.columns:
            moved.extend(bytes(r.segment).decode() for r in df.where("segment is not null").collect())
        return stored(df, purpose)

    monkeypatch.setattr(repeats, "stored", watched)
    found = {r.doc_id: r.n_removed for r in mark_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert found[0] == found[2] == 0 and found[1] == 400 and 200 <= found[3] < 210
    # Around the edges of a passage an anchor can still see other text.
    assert not [s for s in moved if s in copied or s in passage[30:-30]]


def test_repeated_passages_beside_a_very_common_line(spark, monkeypatch):
    draw = random.Random(4)
    other = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    line = other(64)
    texts = [other(90) + line + other(90) for _ in range(120)]
    texts += [texts[7][60:200], texts[90][:130] + other(40)]

    def few_at_once(data, bounds, length):
        assert len(bounds) <= 40, "one task orders all segments of the line"
        return suffix_order(data, bounds, length)

    monkeypatch.setattr(repeats, "COLLECTION", 20)
    monkeypatch.setattr(repeats, "suffix_order", few_at_once)
    found = {r.doc_id: r for r in mark_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    seen = set()
    for i, text in enumerate(texts):
        runs = [text[k : k + 50] for k in range(len(text) - 49)]
        gone = {k + j for k, run in enumerate(runs) if run in seen for j in range(50)}
        assert found[i].kept.decode() == "".join(c for k, c in enumerate(text) if k not in gone)
        seen.update(runs)


def test_benchmark_matches(spark, docs):
    items = [("a", PASSAGE), ("b", "ONE, two!"), ("c", None), ("d", "..."), (None, "word")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {tuple(w[k : k + 10]) for _, t in items for w in [split(t)] if w for k in range(max(1, len(w) - 9))}
    want = {}
    for i, t in TEXTS.items():
        w = split(t)
        want[i] = (len(w), len({j for x in windows for k in range(len(w) - len(x) + 1) if tuple(w[k : k + len(x)]) == x for j in range(k, k + len(x))}))
    found = find_benchmark(docs, benchmark)
    assert {r.doc_id: (r.n_words, r.n_hit) for r in found.collect()} == want
    clean = remove_benchmark(docs, benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [i for i, (_, hit) in want.items() if hit == 0]


def test_scores_count_tokens_and_fit_known_text_better(spark, docs):
    held_out = {i for i in TEXTS if i % 5 == 1}
    tokens = {i: [*_words(t), None] for i, t in TEXTS.items()}
    counts = Counter(w for i, x in tokens.items() if i not in held_out for w in x)
    total, distinct = sum(counts.values()), len(counts)
    for r in score_texts(docs.withColumn("train", F.col("doc_id") % 5 != 1)).collect():
        mine = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(mine), sum(counts[w] > 0 for w in mine), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in mine), rel_tol=1e-9)
        assert r.score <= 0 and (r.bits_per_byte < 8 or not r.train)


def test_scores_learn_phrases_of_several_words(spark):
    # Only the bytes five to seven places back tell which digit follows.
    draw = random.Random(1)
    lines = ["".join(draw.choice(("ab -- 1 ", "cd -- 2 ", "ef -- 3 ", "gh -- 4 ")) for _ in range(300)) for _ in range(10)]
    scored = score_texts(spark.createDataFrame([(i, t, i > 0) for i, t in enumerate(lines)], "doc_id bigint, text string, train boolean"))
    # Two bits for each group of eight bytes; not knowing the digit would double that.
    assert scored.where("not train").first().bits_per_byte < 0.3


def _resident():
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")


def test_a_worker_gives_back_the_memory_that_it_freed():
    kept = []

    def total(n):
        many = [np.ones(6000) for _ in range(n)]
        kept.append(np.ones(6000))  # lies behind the others, so that freeing them alone gives nothing back
        return sum(x.sum() for x in many)

    def group(n):
        return total(n)

    def pair(n, m):
        return total(n + m)

    def slices(numbers):
        for n in numbers:
            yield total(n)

    for run in (lambda: frugal(group)(2000), lambda: frugal(pair)(1500, 500), lambda: sum(frugal(slices)([1000, 1000]))):
        before = _resident()
        assert run() == 6000 * 2000
        assert _resident() - before < 30 << 20


def test_counting_a_block_takes_a_few_times_its_size():
    lines = _lines_of_rare_words(3000)
    texts, size = pa.table({"text": lines, "train": [True] * len(lines)}), sum(map(len, lines))
    asked, most = _peak(lambda: context_tree._questions(texts, 40))
    assert most < 25 * size
    (words, grams), most = _peak(lambda: context_tree._training_counts(texts, *[x[0] for x in asked]))
    assert most < 25 * size and words.sum() == 101 * len(lines) and grams.sum() == size


def test_piece_ids_are_those_of_the_library_and_decode(spark, docs):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, transducer = sentencepiece.SentencePieceProcessor(model_file=path), read_model(path)
    for text in ["  two  spaces ", "\n\t x", "def f(x):\n        return x", "é ﬁ 😀 ▁", "<s> <0x0A>", "a" * 90]:
        assert transducer.encode(text) == library.encode(text)
    for r in decode_pieces(encode_pieces(docs, transducer), transducer).collect():
        assert list(r.ids) == library.encode(TEXTS[r.doc_id] or "")
        assert r.decoded == (TEXTS[r.doc_id] or "")


def test_nearest_vectors_reach_nine_tenths_of_the_true_ones(spark):
    values = np.random.default_rng(5).normal(size=(3000, 24))
    values[1000:1400] = values[1000]  # one very common vector
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [None] * 24), (9003, [float("nan")] * 24), (9004, [1.0])]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)] + odd, "vec_id bigint, embedding array<double>")
    found = defaultdict(list)
    for r in nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for i in range(0, 3000, 50):
        score = values @ values[i]
        score[i] = -np.inf
        assert len(found[i]) == 20
        hits += len(set(found[i]) & set(np.lexsort((np.arange(3000), -score))[:20].tolist()))
    assert sorted(found) == list(range(0, 3000, 50)) and hits >= 0.9 * 20 * 60


def test_more_lists_give_a_query_no_more_rows_to_rank(spark, monkeypatch):
    values = np.random.default_rng(6).normal(size=(1200, 8))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id bigint, embedding array<double>")
    monkeypatch.setattr(nearest, "LIST_SIZE", 20)
    found = Counter(r.query_id for r in nearest.nearest_by_slice(vectors, vectors.where("vec_id % 100 = 0"), 5, 1.0).collect())
    assert sorted(found) == list(range(0, 1200, 100)) and max(found.values()) <= 5 * nearest.SLICES


def test_languages_are_told_apart(spark):
    # Made-up words stand for two languages.
    draw = random.Random(1)
    rows = [(i, " ".join("".join(draw.choice("abcde" if i % 2 else "vwxyz") for _ in range(5)) for _ in range(20)), "ab" if i % 2 else "yz") for i in range(60)]
    rows += [(100, None, "ab"), (101, "12 34", "yz"), (102, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs, learn_languages(docs.where("doc_id < 40 or doc_id >= 100"))).collect()}
    assert all(found[i].lang_pred == ("ab" if i % 2 else "yz") and found[i].accepted and 0 <= found[i].score <= 1 for i in range(60))
    assert all(found[i].lang_pred == "und" and not found[i].accepted for i in (100, 101, 102))


def test_scoring_many_different_words_takes_little_memory():
    lines = _lines_of_rare_words(3000)
    models = train({x: lines[i * 20 : i * 20 + 20] for i, x in enumerate("abcdef")})
    (bits, _), most = _peak(lambda: models.cross_entropy(pa.array(lines)))
    assert most < 40 * sum(map(len, lines))
    assert np.allclose(bits[:100], models.cross_entropy(pa.array(lines[:101]))[0][:100])


def test_a_word_is_encoded_once_and_in_lines():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        coder = WordTokenizer(f.read())
    plain, calls = coder.tokenizer, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return plain.encode_batch_fast(texts, **options)

    coder.tokenizer = Counted()
    # Accents as characters of their own, which the tokenizer composes.
    texts = ["Cafe\u0301 e\u0301te\u0301 cafe\u0301", None, "", " one  two one", "E\u0301te\u0301, it's 12"]
    wanted = [[*plain.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
    for _ in range(2):
        ids, bounds = coder.encode(pa.array(texts), 2)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == wanted
    assert sum(calls) == 1


def test_simple8b_round_trip():
    ids = np.array([0, 1, 2**20, 2**63 + 5, *range(500), *[1] * 300], np.uint64)
    words, blocks, first = encode(ids, np.array([0, 2, 2, len(ids)]))
    assert (decode(words) == ids).all() and first.tolist()[:3] == [0, 1, 1]


def test_hilbert_neighbours_and_shards(spark, docs):
    places = hilbert_places(2, 3)
    cells = sorted(range(64), key=places.__getitem__)
    assert all(abs(a // 8 - b // 8) + abs(a % 8 - b % 8) == 1 for a, b in zip(cells, cells[1:]))
    rows = hilbert_shards(docs.select("doc_id", "text", "n"), ["text", "n"], 4, ["doc_id"]).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_url_rules_and_model(spark):
    urls = spark.createDataFrame([(1, "https://a.Example.org/es/x?q"), (2, "http://x.com/de/"), (3, None), (4, "https://online-casino.example/"), (5, "nothing")], "page_id int, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(urls, labelled_urls(spark)).collect()}
    assert found[1] == ("a.example.org", "/es/x", "example.org/es/", "block") and found[2][2:] == ("com/de/", "block")
    assert found[3][:3] == found[5][:3] == ("", "", None) and found[4][3] == "block"


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicates(none).count() == mark_repeats(none).count() == 0
    assert score_texts(none.withColumn("train", F.lit(True))).count() == 0
    assert find_benchmark(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0
    assert identify_languages(none, learn_languages(none.withColumn("lang", F.lit("x")))).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<double>")
    assert nearest_vectors(vectors, vectors).count() == 0
