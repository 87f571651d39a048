"""Each text operator against a brute-force version or the library it must agree with, on odd rows."""

import hashlib
import os
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockyard.llm import (
    decontamination,
    exact_dedup,
    language_id,
    likelihood,
    line_dedup,
    near_duplicates,
    packing,
    personal_data,
    quality,
    token_counts,
)

SMALL = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_counts_equal_the_library(odd_docs, no_docs):
    library = tokenizer(token_counts.VOCABULARY)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(odd_docs).collect()}
    assert got == {i: (len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in texts_of(odd_docs).items()}
    assert token_counts.count_tokens(no_docs).count() == 0


def test_exact_dedup_keeps_the_last_of_equal_texts(odd_docs, no_docs):
    groups = defaultdict(list)
    for i, text in texts_of(odd_docs).items():
        groups[text.translate(SMALL)].append(i)
    expected = {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids}
    assert {r[0]: tuple(r)[1:] for r in exact_dedup.deduplicate(odd_docs).collect()} == expected
    kept = exact_dedup.drop_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(groups)
    assert exact_dedup.deduplicate(no_docs).count() == 0


def similar_groups(texts, words, percent):
    """Smallest id reachable by links, comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", text.translate(SMALL))
        sets[i] = {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(odd_docs, words, percent):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(odd_docs, words, percent).collect()}
    assert got == similar_groups(texts_of(odd_docs), words, percent)


def test_near_duplicates_join_chains_and_large_groups(spark):
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(words[:i] + [f"x{i}"] + words[i + 1:])) for i in range(60)] + [(99, " ".join(words))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs, 3, 90).collect()}
    assert got == similar_groups(dict(rows), 3, 90)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_line_dedup_keeps_one_document_of_each_repeated_line(odd_docs, no_docs):
    texts = texts_of(odd_docs)
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[line.strip(" \t\n\x0b\f\r").translate(SMALL)].add(i)
    expected = {}
    for i, text in texts.items():
        keys = [(line, line.strip(" \t\n\x0b\f\r").translate(SMALL)) for line in text.split("\n")]
        kept = [line for line, key in keys if len(key) < 40 or len(holders[key]) < 5 or max(holders[key]) == i]
        expected[i] = (len(keys), len(keys) - len(kept), "\n".join(kept))
    assert {r[0]: tuple(r)[1:] for r in line_dedup.drop_repeated_lines(odd_docs).collect()} == expected
    assert sum(dropped for _, dropped, _ in expected.values()) == 10
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_line_keys_need_no_pattern_matching(spark):
    same = ["Étage " + "Ab " * 15 + "Z", "\t Étage " + "aB " * 15 + "z\r", "Étage " + "AB " * 15 + "z\x0b \f"]
    other = ["étage " + "ab " * 15 + "z", "Etage " + "ab " * 15 + "z", " " * 30 + "twenty characters..." + " " * 30]
    docs = spark.createDataFrame(list(enumerate(same + other)), "doc_id long, text string")
    lines = line_dedup.long_lines(docs, 40)
    keys = {r.doc_id: (r.key_a, r.key_b) for r in lines.collect()}
    assert sorted(keys) == [0, 1, 2, 3, 4]
    assert keys[0] == keys[1] == keys[2] and len(set(keys.values())) == 3
    # Matching a pattern against every line takes longer than all other work on it.
    assert "RLIKE" not in lines._jdf.queryExecution().optimizedPlan().toString().upper()


def test_line_index_compacts_its_runs(spark, odd_docs):
    index = line_dedup.LineIndex(spark, fanout=2)
    lines = line_dedup.long_lines(odd_docs, 40).checkpoint()
    for low in (18, 16, 14, 0):
        index.add(lines.filter((F.col("doc_id") >= low) & (F.col("doc_id") < {18: 99, 16: 18, 14: 16, 0: 14}[low])))
    assert [len(level) for level in index.levels] == [0, 0, 1]
    assert [r.keeper for r in index.repeated(5).collect()] == [19]


def test_packing_places_every_token_once(odd_docs, no_docs):
    library, rows = tokenizer(packing.VOCABULARY), packing.pack_documents(odd_docs, capacity=128).collect()
    ids = {i: np.array([*library.encode(t, add_special_tokens=False).ids, 2], "<u4") for i, t in texts_of(odd_docs).items()}
    sequences, covered = defaultdict(list), Counter()
    for r in rows:
        piece = ids[r.doc_id][r.start:r.start + r.length]
        assert len(piece) == r.length and zlib.crc32(piece.tobytes()) == r.ids_crc32
        assert r.length == 128 or r.piece == 0
        covered[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert covered == {i: len(x) for i, x in ids.items()}
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert packing.pack_documents(no_docs).count() == 0


@pytest.mark.parametrize("lengths", [[6, 4, 3, 7, 5, 5], [10] * 3, [4, 4, 4, 3, 3, 2], [1]])
def test_bin_completion_is_optimal_on_small_cases(lengths):
    plan = packing.plan_sequences(np.array(lengths), 10)
    assert sorted(x for filling in plan for x in filling) == sorted(lengths)
    assert max(map(sum, plan)) <= 10 and len(plan) == -(-sum(lengths) // 10)


@pytest.mark.parametrize(("length", "number", "sequences"), [(50, 1000, 50), (1, 3000, 3)])
def test_short_pieces_fill_their_sequences(length, number, sequences):
    plan = packing.plan_sequences(np.full(number, length), 1024)
    assert len(plan) == sequences and sum(map(len, plan)) == number


def test_completions_are_the_undominated_fillings():
    counts = np.bincount([2, 3, 3, 4, 9], minlength=21)
    assert list(packing.completions(counts, 12)) == [(9, 3)]
    assert list(packing.completions(counts, 10)) == [(4, 3, 3), (9,)]


@pytest.mark.parametrize("window", [3, 4, 10])
def test_contamination_equals_window_lookup(spark, window):
    random = np.random.default_rng(window)
    items = [(str(i), " ".join(random.choice(list("abcd"), size=random.integers(4, 14)))) for i in range(20)] + [("n", None)]
    texts = {i: " ".join(random.choice([*"ABCD", "zz"], size=40)) for i in range(80)} | {900: "", 901: None}
    windows = defaultdict(set)
    for name, text in items:
        words = (text or "").split()
        for k in range(max(1, len(words) - window + 1) if words else 0):
            windows[tuple(words[k:k + window])].add(name)
    expected = {}
    for i, text in texts.items():
        words, hit, met = (text or "").lower().split(), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if names := windows.get(tuple(words[k:k + size])):
                    hit |= set(range(k, k + size))
                    met |= names
        expected[i] = (len(words), len(hit), sorted(met))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.contamination(docs, benchmark, window)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == expected
    cleaned = decontamination.decontaminate(docs, benchmark, window, most_coverage=1.0)
    assert cleaned.count() == len(texts) and cleaned.columns == docs.columns
    assert decontamination.contamination(docs, benchmark.limit(0), window).filter("n_hit > 0").count() == 0


def test_personal_data_base_findings(odd_docs, no_docs):
    found = personal_data.find_personal_data(odd_docs).select(
        "doc_id", personal_data.spans_text(F.col("base")).alias("base")).collect()
    last = max(texts_of(odd_docs))
    assert {r.doc_id for r in found if r.base} == {last}
    text = texts_of(odd_docs)[last]
    assert [text[int(a):int(b)] for _, a, b in (s.split(":") for s in found[-1].base.split(","))] == [
        "someone.else@mail.example.com", "+1 (803) 555-0199", "10.0.0.25", "a@b.c", "_d@e.f"]
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_personal_data_trees_separate_known_from_unknown():
    model = personal_data.fit([(2, 1, True, 90), (2, 0, False, 50), (3, 1, True, 10), (3, 5, False, 10)])
    assert model.score(personal_data._code(2, 1)) >= model.thresholds[2] > model.score(personal_data._code(2, 0))
    assert personal_data.fit([]).thresholds[0] == float("inf")


def test_personal_data_adds_common_loose_forms(spark):
    # Made-up addresses and numbers.
    loose = ["write to bob (at) host (dot) org soon", "we are on (555) 987-6543 now", "tel 555-987-6543"]
    other = ["rows 555 987 6543 of it", "dinner @ example.com tonight"]
    docs = spark.createDataFrame(list(enumerate([*loose * 20, *other * 20, *["a.b@example.com"] * 5])), "doc_id long, text string")
    found = {r.doc_id: len(r.spans) for r in personal_data.find_personal_data(docs).collect()}
    assert found == {i: int(i < 60 or i >= 100) for i in range(105)}


def test_personal_data_on_wordings_it_was_not_taught(spark):
    # Made-up addresses and numbers.
    personal = ["Bitte an ute.k [at] firma [dot] de", "her e-mail is u.k @ firma.de", "ring (555) 222-3344 after six", "Handy 555 222 3344",
                "card 4111 1111 1111 1111 12/27", "fax: 555.222.3344", "leave word with kim (at) post (dot) net"]
    other = ["concert @ arena.com on Friday", "sums of 555 222 3344 were seen", "model K-555-222-3344", "eggs @ 2.40 a box",
             "number 4111 1111 1111 1112", "build 10.20.999.4", "glance (at) page.4"]
    docs = spark.createDataFrame(list(enumerate(personal + other)), "doc_id long, text string")
    found = {r.doc_id for r in personal_data.find_personal_data(docs).collect() if r.spans}
    assert found == set(range(len(personal)))


def test_personal_data_in_a_text_with_very_many_matches(spark):
    # Made-up addresses: strict ones, and loose ones between them.
    text = "a.b@example.com, e-mail: kim (at) post (dot) net; " * 10_000
    spans = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).select(
        F.size("base"), F.size("spans"), F.element_at("base", -1)["end"], F.element_at("spans", -1)["end"]).first()
    assert tuple(spans) == (10_000, 20_000, len(text) - 35, len(text) - 2)


def test_language_and_quality_on_held_out_rows(spark, data_root, odd_docs, no_docs):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    held = F.col("doc_id") % 3 == 0
    languages = language_id.train(docs.filter(~held))
    right = language_id.identify(docs, languages).join(docs.filter(held), "doc_id").select(
        F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97
    odd = {r.doc_id: r.lang_pred for r in language_id.identify(odd_docs, languages).collect()}
    assert len(odd) == odd_docs.count() and [odd[i] for i in (0, 1, 2, 6)] == ["und"] * 4
    model = quality.train(docs.filter(~held).join(labels, "doc_id"))
    right = quality.score_quality(docs, model).join(labels, "doc_id").filter(held & F.col("quality").isNotNull()).select(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    assert quality.score_quality(odd_docs, model).filter("score between 0 and 1").count() == odd_docs.count()
    empty = quality.train(no_docs.withColumn("quality", F.lit(1)))
    assert {r.score for r in quality.score_quality(odd_docs, empty).collect()} == {0.5}
    assert {r.lang_pred for r in language_id.identify(odd_docs, language_id.train(no_docs)).collect()} == {"und"}


def test_likelihood_prefers_seen_word_order(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, "red green blue " * 40) for i in range(200)], "doc_id long, text string")
    model = likelihood.train(docs)
    probes = spark.createDataFrame([(0, "red green blue " * 5), (1, "green red blue " * 5), (2, "")], "doc_id long, text string")
    seen, mixed, empty = likelihood.score_likelihood(probes, model).orderBy("doc_id").collect()
    assert seen.log_likelihood > mixed.log_likelihood + 5 and (empty.n_words, empty.log_likelihood, empty.per_word) == (0, 0, None)
    assert likelihood.score_likelihood(odd_docs, likelihood.train(no_docs)).count() == odd_docs.count()


def test_likelihood_gives_every_word_a_probability_by_context():
    network = likelihood.first_network(np.arange(90))
    network.weights += np.random.default_rng(1).normal(0, 0.3, network.weights.shape).astype(np.float32)
    end = network.n_ids
    context = [end, end, 3, 50, 7, 9, end, end]

    def chance(word, at):
        return float(np.exp(network.log_probabilities(np.array(context[:at] + [word] + context[at + 1:], np.int32))[at - 2]))

    for at in (2, 3, 5):
        assert sum(chance(word, at) for word in range(end)) == pytest.approx(1, abs=1e-5)
    vectors, nodes, positions = network.parts()
    state = np.tanh(sum(vectors[context[3 + k]] @ positions[i] for i, k in enumerate((-2, -1, 1, 2))))
    state[-1] = 1
    node, expected = 50 + end, 1.0
    while node > 1:
        right = 1 / (1 + np.exp(-nodes[node // 2] @ state))
        expected *= right if node % 2 else 1 - right
        node //= 2
    assert chance(50, 3) == pytest.approx(expected, rel=1e-4)


def test_likelihood_untrained_is_each_words_share():
    counts = np.random.default_rng(2).integers(0, 50, 77)
    network = likelihood.first_network(counts)
    stream = np.r_[77, 77, np.arange(77), 77, 77].astype(np.int32)
    assert np.exp(network.log_probabilities(stream)) == pytest.approx((counts + 1) / (counts + 1).sum(), rel=1e-3)


def test_likelihood_tells_apart_words_of_equal_frequency(spark):
    docs = spark.createDataFrame([(i, "the cat drinks milk . the dog eats meat . " * 30) for i in range(100)], "doc_id long, text string")
    model = likelihood.train(docs)
    probes = spark.createDataFrame([(0, "the cat drinks milk . the dog eats meat ."), (1, "the dog drinks milk . the cat eats meat .")],
                                   "doc_id long, text string")
    usual, swapped = (r.log_likelihood for r in likelihood.score_likelihood(probes, model).orderBy("doc_id").collect())
    assert usual > swapped + 3


def test_likelihood_learns_every_frequent_word_pair(spark):
    words = [f"word{i}" for i in range(20)]
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.repeat(F.lit(" ".join(words) + " "), 600).alias("text"))
    model = likelihood.train(docs, words_per_shard=400_000)
    score = likelihood.score_likelihood(docs.limit(1), model).first()
    assert score.n_words == 12_000 and score.per_word > -0.1
