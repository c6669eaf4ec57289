"""Language-model scores, host rates and the data-folder queries against direct computations.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from loadlens.llm import host_rules, language_model, line_dedup, mixing, set_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")
END = None


def tokens(text):
    return [*WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")), END]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    # Few frequent and many rare words, so that pairs have every count from 1 upwards.
    words = [f"Wort{int(rng.paretovariate(0.7))}" for _ in range(3000)]
    found, at = [None, "", " \x0b\n", "wort1", "Ünbekannt x"], 0
    while at < len(words):
        n = rng.randint(1, 60)
        found.append(" ".join(words[at : at + n]).replace("Wort7 ", "Wort7\n") + rng.choice(["", "\n#1 $ &\n#1 $ &\n \n ", "\r\n"]))
        at += n
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, t, None if i % 9 == 0 else f"host{i % 5}") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


class WordPairs:
    """The interpolated model written out with dictionaries."""

    def __init__(self, training):
        self.words, self.pairs = Counter(), Counter()
        for text in training:
            sequence = tokens(text)
            self.words.update(sequence)
            self.pairs.update(zip([END, *sequence], sequence))
        self.before, self.after = defaultdict(set), defaultdict(list)
        for (v, w), n in self.pairs.items():
            self.before[w].add(v)
            self.after[v].append(n)
        self.pair_discount = self.discount(Counter(self.pairs.values()))
        self.word_discount = self.discount(Counter(len(vs) for vs in self.before.values()))

    @staticmethod
    def discount(types):
        y = types[1] / (types[1] + 2 * types[2])
        steps = [0, *(k - (k + 1) * y * types[k + 1] / types[k] for k in (1, 2, 3))]
        assert all(0.05 <= d <= k - 0.05 for k, d in enumerate(steps) if k)
        return lambda n: steps[min(n, 3)]

    def alone(self, w):
        spared = sum(self.word_discount(len(vs)) for vs in self.before.values())
        n = len(self.before[w]) if w in self.before else 0
        return (n - self.word_discount(n) + spared / (len(self.words) + 1)) / len(self.pairs)

    def probability(self, w, v):
        if v not in self.after:
            return self.alone(w)
        n, freed = self.pairs.get((v, w), 0), sum(map(self.pair_discount, self.after[v]))
        return (n - self.pair_discount(n) + freed * self.alone(w)) / sum(self.after[v])


def test_scores_equal_the_model_written_out(spark, folder, texts):
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    model = WordPairs(t for i, t in texts.items() if i not in held)
    for v in (END, "wort1", "wort2", "never-seen"):
        assert math.isclose(sum(model.probability(w, v) for w in [*model.words, "unknown"]), 1)
    total, scored = sum(model.words.values()), language_model.text_scores(spark, folder).collect()
    assert {r.doc_id for r in scored} == set(texts) and held
    for r in scored:
        sequence = tokens(texts[r.doc_id])
        base = sum(math.log10((model.words[w] + 1) / (total + len(model.words) + 1)) for w in sequence)
        score = sum(math.log10(model.probability(w, v)) for v, w in zip([END, *sequence], sequence))
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(sequence), total)
        assert r.n_known == sum(w in model.words for w in sequence)
        assert math.isclose(r.base_score, base) and math.isclose(r.score, score)


def test_host_rules_count_symbols_lines_and_failures(spark, folder, texts):
    hosts, rows = defaultdict(list), host_rules.quality_verdicts(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        lines = [line for line in text.split("\n") if WORD.search(line)]
        symbols = len(re.findall("[#*$%&|<>]", text))
        assert (r.n_symbols, r.n_dup_lines) == (symbols, len(lines) - len(set(lines)))
        failed = r.base_failed or 100 * symbols > 10 * r.word_chars
        hosts[None if r.doc_id % 9 == 0 else r.doc_id % 5].append((failed, r))
    n, mean = len(rows), sum(f for own in hosts.values() for f, _ in own) / len(rows)
    spread = sum(len(own) * (sum(f for f, _ in own) / len(own) - mean) ** 2 for own in hosts.values()) / n
    variance = max(spread - mean * (1 - mean) * len(hosts) / n, 1e-6)
    strength = max(mean * (1 - mean) / variance - 1, 1)
    for own in hosts.values():
        rate = (sum(f for f, _ in own) + mean * strength) / (len(own) + strength)
        assert all(math.isclose(r.host_rate, rate) and r.kept == (not failed and rate <= 0.5) for failed, r in own)


def test_queries_over_a_folder_return_every_document(spark, folder, texts):
    kept = {r.doc_id: r for r in line_dedup.kept_lines(spark, folder).collect()}
    assert set(kept) == set(texts)
    # No line is long enough to be dropped from several documents.
    assert all(r.n_dropped == 0 and r.kept_sha256 == hashlib.sha256((texts[i] or "").encode()).hexdigest() for i, r in kept.items())
    mixed = mixing.mixture(spark, folder).collect()
    assert sorted(r.doc_id for r in mixed) == sorted(texts)
    groups = {r.doc_id: r.component_id for r in set_join.near_copies(spark, folder).collect()}
    assert groups == {i: i for i in texts}  # no two texts are alike, so no signature repeats
