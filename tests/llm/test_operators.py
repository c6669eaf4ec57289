"""The training-data operators against direct computations on small made-up rows.

The texts hold white space of all kinds, repeated lines, copies and very long words; some rows
have null texts, null ids or are repeated.
"""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from loadlens.llm import (exact_search, host_rules, language_model, line_dedup, mixing, packing, quality_model, set_join,
                          suffix_dedup, token_files)
from loadlens.llm.components import connected_components
from loadlens.llm.shared import new_folder, stage
from loadlens.llm.tokens import tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LINE = "All rights in this made-up line are reserved by nobody."


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def made_up_texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 9))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    passage, near = prose(70), prose(200).split()
    texts = [prose(rng.randint(5, 300)) for _ in range(40)]
    texts += [f"{prose(60)}\n {LINE.upper()}\t\n{prose(30)}" for _ in range(6)]
    texts += [f"{prose(90)} {passage} {prose(40)}" for _ in range(4)]
    texts += [" ".join(near), " ".join([*near[:-1], "other"]), " ".join(near), " ".join([*near[:100], "x", *near[101:]])]
    texts += [None, "", "  \n\t ", "one", "a  b\n\nc.", "x" * 5000, "<|endoftext|> is plain text", prose(9000), "a b " * 300]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 4}", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_places_every_id_once_without_padding(docs, ids):
    rows = packing.pack_documents(docs, tokenizer_path(), window=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert set(by_doc) == set(ids)
    for i, pieces in by_doc.items():
        whole, at = [*ids[i], 1], 0
        for p in sorted(pieces, key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(whole), crc(whole[at : at + p.length]))
            at += p.length
        assert at == len(whole)
    for pieces in by_sequence.values():
        at = 0
        for p in sorted(pieces, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 256 and at & (at - 1) == 0


def test_packer_fills_windows_that_no_multiset_fits():
    packer = packing.Packer(100, 0)
    placed = [p for k, n in enumerate([70] * 50 + [45] * 3) for p in packer.add(k, n)]
    placed += [*packer.pack(False), *packer.pack(True)]
    lengths = Counter()
    for _, _, length, sequence, _ in placed:
        lengths[sequence] += length
    assert sum(lengths.values()) == 70 * 50 + 45 * 3
    assert all(n == 100 or n & (n - 1) == 0 for n in lengths.values())


@pytest.mark.parametrize("seed", range(20))
def test_fullest_multiset_matches_all_subsets(seed):
    rng = random.Random(seed)
    counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(4)}
    sums = {0}
    for length, n in counts.items():
        sums = {s + length * k for s in sums for k in range(n + 1)}
    chosen = packing.fullest_multiset(counts, 60)
    assert all(chosen[k] <= counts[k] for k in chosen)
    assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= 60)


def test_token_files_round_trip(spark, docs, ids):
    folder = new_folder(spark, "token-test")
    files = stage(token_files.write_token_files(docs, folder, tokenizer_path()), "token-test-list")
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(files, folder).collect()}
    at = 0
    for i in sorted(ids):
        assert got[i] == (at, len(ids[i]) + 1, crc([*ids[i], 0]))
        at += len(ids[i]) + 1


def test_rank_coding_covers_all_lengths():
    values = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    control, data = token_files.encode_ranks(values)
    assert token_files.decode_ranks(control, data, len(values)).tolist() == values.tolist()


def test_repeated_lines_stay_in_one_document(docs, texts):
    def key(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    dropped = 0
    for r in line_dedup.drop_repeated_lines(docs).collect():
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == r.doc_id]
        assert (r.n_lines, r.n_dropped, r.text or "", r["size"]) == (len(lines), len(lines) - len(kept), "\n".join(kept), "clash")
        dropped += r.n_dropped
    assert dropped == 5


def test_perfect_hash_is_a_bijection():
    first, second = (np.random.default_rng(s).integers(0, 2**63, 5000).astype(np.uint64) for s in (1, 2))
    table = line_dedup.PerfectHash.build(first, second)
    assert sorted(table.index(first, second).tolist()) == list(range(5000))


def test_mixture_meets_its_targets(docs, texts):
    rows = mixing.mix_documents(docs).collect()
    assert len(rows) == len(texts)
    taken, targets, sizes = Counter(), {}, Counter()
    for r in rows:
        assert r["size"] == len(WORD.findall(texts[r.doc_id] or "")) and 0 <= r.taken <= 3 * r["size"]
        assert r.taken == sum(c.words for c in r.copies) and all(0 <= c.position <= 1 for c in r.copies)
        taken[r.source] += r.taken
        sizes[r.source] += r["size"]
        targets[r.source] = r.target
    assert all(abs(taken[s] - t) < 1 and t <= 3 * sizes[s] + 1e-6 for s, t in targets.items())
    assert math.isclose(sum(targets.values()), sum(sizes.values()))
    order = [r.copy.position for r in mixing.in_training_order(mixing.mix_documents(docs)).collect()]
    assert order == sorted(order)


def test_mixture_targets_match_repeated_resharing(docs, texts):
    """Shares all words by weight and, while a source has more than three times its size, shares the excess again."""
    rows = mixing.mix_documents(docs).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.source] += len(WORD.findall(texts[r.doc_id] or ""))
    weights = {s: k % 3 + 1 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, open_ = {}, set(sizes)
    while True:
        left = sum(sizes.values()) - sum(full.values())
        targets = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        above = {s for s in open_ if targets[s] > 3 * sizes[s]}
        if not above:
            break
        full |= {s: 3 * sizes[s] for s in above}
        open_ -= above
    targets |= full
    assert all(math.isclose(r.target, targets[r.source]) and r.source_size == sizes[r.source] for r in rows)


def test_host_rules_measure_whole_texts(docs, texts):
    for r in host_rules.apply_host_rules(docs).collect():
        words = WORD.findall(texts[r.doc_id] or "")
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {p for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for p in range(k, k + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_a_bad_host_takes_its_documents_along(spark):
    rng = random.Random(1)
    good = [" ".join(f"w{rng.randint(0, 9999)}" for _ in range(50)) for _ in range(60)]
    rows = [(i, t, "bad" if i < 6 else "good") for i, t in enumerate(good)] + [(100 + i, "short", "bad") for i in range(60)]
    kept = {r.doc_id for r in host_rules.apply_host_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
            .where("kept").collect()}
    assert kept == set(range(6, 60))


def test_similar_documents_share_a_component(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(lower(t or ""))
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in set_join.similar_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_language_model_is_a_distribution_and_prefers_its_corpus(spark, docs, texts):
    model = language_model.train(docs.select("text"), 1000)
    vocabulary = {w for t in texts.values() for w in WORD.findall(lower(t or ""))}
    assert model.vocabulary == len(vocabulary) + 1 and model.tokens == sum(len(WORD.findall(t or "")) + 1 for t in texts.values())
    first = [(w,) for w in [*vocabulary, "never-seen-word", ""]]
    scores = [r for r in language_model.score_texts(spark.createDataFrame(first, "text string"), model).collect()]
    ends = {r.text: r for r in scores}
    assert ends[""].n_tokens == 1 and ends["never-seen-word"].n_known == 1
    assert all(r.score < 0 for r in scores)
    whole = language_model.score_texts(docs, model).where("text is not null").selectExpr("sum(score)", "sum(base_score)").first()
    assert whole[0] > whole[1]


def test_shared_passages_are_found_whole(docs, texts):
    size = sum(len((t or "").encode()) for t in texts.values())
    got = defaultdict(set)
    for r in suffix_dedup.shared_passages(docs, size).collect():
        assert r.match_doc_id != r.doc_id
        got[r.doc_id] |= set(range(r.start_word, r.end_word))
    windows, want = defaultdict(set), defaultdict(set)
    words = {i: WORD.findall(lower(t or "")) for i, t in texts.items()}
    for i, w in words.items():
        for k in range(len(w) - 49):
            windows[tuple(w[k : k + 50])].add(i)
    for i, w in words.items():
        for k in range(len(w) - 49):
            if len(windows[tuple(w[k : k + 50])]) > 1:
                want[i] |= set(range(k, k + 50))
    assert got == want and len(want) == 8


def found_passages(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {tuple(r) for r in suffix_dedup.shared_passages(docs, sum(map(len, texts))).collect()}


def numbered(name, n):
    return " ".join(f"{name}-{k}" for k in range(n))


def test_passages_that_go_on_after_a_very_common_notice_are_found(spark):
    notice = numbered("notice23", 40)
    texts = [f"{numbered(f'own{i}', 9)} {notice} {numbered(f'pair{i // 2 if i < 40 else i}', 10)}" for i in range(12000)]
    assert found_passages(spark, texts) == {(i, 9, 59, i ^ 1) for i in range(40)}


def test_passages_that_begin_before_a_common_notice_are_found(spark):
    notice = numbered("notice", 40)
    texts = [f"{numbered(f'pair{i // 2 if i < 40 else i}', 15)} {notice} {numbered(f'own{i * 7919 % 3000}', 60)}" for i in range(3000)]
    assert found_passages(spark, texts) == {(i, 0, 55, i ^ 1) for i in range(40)}


def test_a_phrase_repeated_many_times_is_found_whole(spark):
    assert found_passages(spark, ["again and " * 20000, "again and " * 100]) == {(0, 0, 40000, 1), (1, 0, 200, 0)}


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=12).round(2).tolist() for i in range(300)}
    vectors |= {300: vectors[5], 301: vectors[5], 302: None, 303: [float("nan")] * 12, 304: [1.0, None]}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    usable = {i: np.floor(np.array(v) * 256).astype(int) for i, v in vectors.items() if i < 302}
    want = {(q, n + 1, i, s) for q in usable if q % 50 == 0
            for n, (s, i) in enumerate(sorted(((int(usable[q] @ v), i) for i, v in usable.items() if i != q), key=lambda x: (-x[0], x[1]))[:5])}
    assert {tuple(r) for r in exact_search.search(df, df.vec_id % 50 == 0).collect()} == want


def test_search_in_odd_blocks_matches_brute_force():
    for seed, (scale, zeros) in enumerate([(1, 0), (300, 0.9), (300, 0), (30000, 0.5), (10**9, 0), (10**9, 0.95)]):
        rng = np.random.default_rng(seed)
        vectors = np.where(rng.random((400, 9)) < zeros, 0, rng.integers(-scale, scale, (400, 9)))
        vectors[::7], ids = vectors[0], rng.integers(0, 600, 400)
        index = exact_search.ImpactIndex(ids, vectors)
        for query in [*vectors[:9], np.zeros(9, np.int64)]:
            others = sorted((-int(v @ query), int(i)) for i, v in zip(ids, vectors) if i != ids[0])
            assert [(-s, i) for i, s in zip(*index.search(ids[0], query, 5))] == others[:5]


def test_search_reads_part_of_the_postings(monkeypatch):
    vectors = np.random.default_rng(1).normal(scale=32, size=(3000, 64)).astype(np.int16)
    index, read, count = exact_search.ImpactIndex(np.arange(3000), vectors), [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda at, *args, **kwargs: read.append(len(at)) or count(at, *args, **kwargs))
    for i in range(20):
        index.search(i, vectors[i].astype(np.int64), 5)
    assert 0 < sum(read) < 20 * vectors.size


def test_quality_model_ranks_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    held = [(r.score, labels[r.doc_id]) for r in quality_model.quality_scores(spark, folder).collect() if r.held_out and r.doc_id in labels]
    good, bad = [s for s, q in held if q == 1], [s for s, q in held if q == 0]
    assert sum(g > b for g in good for b in bad) > 0.95 * len(good) * len(bad)


def test_empty_tables_give_no_rows(spark, empty):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [packing.pack_documents(empty, tokenizer_path()), line_dedup.drop_repeated_lines(empty), mixing.mix_documents(empty),
               host_rules.apply_host_rules(empty), set_join.similar_groups(empty), suffix_dedup.shared_passages(empty, 0),
               language_model.score_texts(empty, language_model.train(empty.select("text"), 0)),
               quality_model.score_quality(empty, quality_model.train(empty, labels)), exact_search.search(vectors, vectors.vec_id == 0),
               token_files.write_token_files(empty, new_folder(spark, "none"), tokenizer_path())]
    assert [r.count() for r in results] == [0] * len(results)


def test_rows_without_an_id_and_repeated_rows_are_kept(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(None, text), (None, None), (1, text), (1, text), (2, text)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert packing.pack_documents(df, tokenizer_path()).groupBy("doc_id").count().count() == 3
    assert line_dedup.drop_repeated_lines(df).count() == 5
    groups = Counter((r.doc_id, r.component_id) for r in set_join.similar_groups(df).collect())
    assert groups == {(None, None): 2, (1, 1): 2, (2, 1): 1}
    assert mixing.mix_documents(df.selectExpr("*", "'a' AS source")).count() == 5
    assert {(r.doc_id, r.match_doc_id) for r in suffix_dedup.shared_passages(df, 1000).collect()} == {(1, 2), (2, 1)}
