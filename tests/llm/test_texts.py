"""Operators on whole texts, against brute-force versions."""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from alertlake.llm import bpe, line_dedup, near_dedup, packing, passages, quality_rules, queries, secret_scan, token_counts
from tests.llm.corpus import SCHEMA, by_id, make_documents, words_of

LOWER = {i: i + 32 for i in range(65, 91)}


@pytest.fixture(scope="module")
def rows():
    return make_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


def test_encoding_equals_the_merges_and_decodes(docs, empty, rows, vocabulary, library):
    encoded = bpe.encode_documents(docs, vocabulary)
    decoded = by_id(bpe.decode_documents(encoded, vocabulary).collect(), "text")
    for doc_id, (tokens,) in by_id(encoded.collect(), "tokens").items():
        expected = library.encode(rows[doc_id][1] or "", add_special_tokens=False).ids
        assert tokens == expected
        assert decoded[doc_id] == (library.decode(expected, skip_special_tokens=False),)
    assert bpe.digest_documents(empty, vocabulary).count() == 0


def test_packing_loses_no_token_and_leaves_no_gap(docs, empty, rows, vocabulary, library):
    pieces = packing.pack_documents(docs, vocabulary, end_token=2, sequence_tokens=64, window_sequences=4, shares={"s1": 3, "s2": 1}).collect()
    assert len(by_id(pieces, "length")) == len({r[0] for r in rows})
    repeats = Counter(r[0] for r in rows)
    tokens = {r[0]: library.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in rows}
    own, places = defaultdict(int), []
    for p in pieces:
        ids = tokens[p["doc_id"]]
        assert np.frombuffer(p["ids"], "<u4").tolist() == ids[p["start"] : p["start"] + p["length"]]
        assert p["doc_tokens"] == len(ids)
        own[p["doc_id"]] += p["length"]
        places.append((p["sequence_id"] * 64 + p["offset"], p["length"]))
        assert p["offset"] + p["length"] <= 64
        assert own[p["doc_id"]] <= len(ids) * repeats[p["doc_id"]]
    places.sort()
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    assert packing.pack_documents(empty, vocabulary, end_token=2).count() == 0


def test_every_one_of_many_sources_is_present_throughout(spark, vocabulary):
    texts = [(8 * s + i, "one two three four " * 5, f"host{s}", "x") for s in range(300) for i in range(8)]
    texts += [(9000 + i, "one two three four " * 5, f"single{i}", "x") for i in range(80)]
    docs = spark.createDataFrame(texts, SCHEMA).coalesce(2)
    pieces = packing.pack_documents(docs, vocabulary, end_token=2, sequence_tokens=64, window_sequences=16).collect()
    places = sorted((p["sequence_id"] * 64 + p["offset"], p["length"], p["doc_id"]) for p in pieces)
    assert places[0][0] == 0 and all(a + n == b for (a, n, _), (b, _, _) in zip(places, places[1:]))
    end = sum(places[-1][:2])
    thirds = defaultdict(set)
    for at, _, doc_id in places:
        thirds[doc_id // 8 if doc_id < 9000 else "singles"].add(3 * at // end)
    assert len(thirds) == 301 and all(found == {0, 1, 2} for found in thirds.values())


def test_windows_hold_the_target_proportions():
    phases = packing.plan_phases([1000, 5000, 700], [1, 2, 0])
    served = {0: Counter(), 1: Counter(), 2: Counter()}
    covered = set()
    for queue, total in enumerate((1000, 5000, 700)):
        for at, run in packing.place(phases, queue, 0, total, window=300):
            served[queue][at // 300] += run
            covered |= set(range(at, at + run))
    assert covered == set(range(6700))
    assert all(served[0][w] == 100 and served[1][w] == 200 for w in range(10))
    assert all(served[2][w] == 0 for w in range(20))


def test_secrets_and_their_spread(spark):
    # All values below are made up for this test.
    own, copied = "AKIA" + "Q7" * 8, "ghp_" + "a1B2" * 6
    texts = [(i, f"é key {copied} end", f"o{i}", "x") for i in range(5)]
    texts += [(10, f"my API_key = '{own}' and Token: secret : abcdefgh1", "o1", "x"), (11, None, None, "x"), (12, "glpat-" + "z9" * 10, "o2", "x"), (13, "password=short", "o2", "x")]
    docs = spark.createDataFrame(texts + texts[-2:], SCHEMA)
    found = by_id(secret_scan.scan_secrets(docs, "doc_id", "source").collect(), "spans")
    assert [(s["kind"], s["start"]) for s in found[10][0]] == [("assign", 3), ("access", 14)]
    assert found[0][0] == [] and found[11][0] == [] and found[13][0] == []
    assert [(s["kind"], s["start"], s["end"], s["live"]) for s in found[12][0]] == [("service", 0, 26, True)]
    masked = by_id(secret_scan.mask_secrets(docs, "doc_id", "source").collect(), "text")
    assert masked[12] == ("[secret]",) and masked[11] == (None,) and masked[10][0].startswith("my [secret]' and")
    assert secret_scan.mask_secrets(docs, "doc_id", "source").count() == docs.count()


def test_a_secret_of_one_owner_stays_live_however_often_it_occurs(spark, workdir):
    # The token is made up for this test.
    texts = [(i, "use glpat-" + "k4" * 10, "one", "x") for i in range(50)]
    spark.createDataFrame(texts, SCHEMA).write.parquet(f"{workdir}/documents.parquet")
    found = by_id(queries.secret_spans(spark, workdir).collect(), "spans", "n_live")
    assert found == {i: ("service:4:30", 1) for i in range(50)}
    masked = corpus_pipeline.mask_secrets(spark, queries.read_table(spark, workdir, "documents"), workdir)
    assert {r["text"] for r in masked.collect()} == {"use [secret]"}


def test_quality_measures_and_host_verdicts(spark, docs, empty, rows):
    judged = by_id(quality_rules.judge_documents(quality_rules.measure_texts(docs), "source").collect(), "n_words", "n_repeat_words", "n_dup_lines", "base_failed", "kept")
    for doc_id, text, *_ in rows:
        words = words_of(text)
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = {i + n for i, w in enumerate(windows) if times[w] > 1 for n in range(3)}
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        failed = len(words) < 50 or 2 * len(repeated) > len(words)
        assert judged[doc_id][:4] == (len(words), len(repeated), len(lines) - len(set(lines)), failed)
        assert not (failed and judged[doc_id][4])
    assert quality_rules.judge_documents(quality_rules.measure_texts(empty), "source").count() == 0


def test_clean_and_junk_hosts_change_the_verdict(spark):
    plain, symbols = (100, 0, 0, 0, 5), (100, 50, 0, 0, 5)
    hosts = {"clean": [symbols] + [plain] * 299, "junk": [plain] + [symbols] * 299, "usual": [symbols] * 5 + [plain] * 5}
    measured = spark.createDataFrame([(h, *m) for h, all_of in hosts.items() for m in all_of], "host string, n_words int, n_symbols int, n_dup_lines int, n_repeat_words int, n_lines int")
    verdicts = {(r["host"], r["n_symbols"] > 0, r["kept"]) for r in quality_rules.judge_documents(measured, "host").collect()}
    assert verdicts == {("clean", True, True), ("clean", False, True), ("junk", True, False), ("junk", False, False), ("usual", True, False), ("usual", False, True)}


def test_a_host_with_few_texts_is_drawn_to_the_usual_rate(spark):
    measured = spark.createDataFrame([("big", i < 10) for i in range(100)] + [("other", i < 20) for i in range(100)] + [("tiny", True)], "host string, bad boolean")
    rates = {r["host"]: r["rates"]["bad"] for r in quality_rules.host_rates(measured, "host", ["bad"]).collect()}
    assert 0.1 < rates["big"] < rates["other"] < rates["tiny"] < 1


def test_a_sign_is_judged_by_how_usual_it_is_at_the_host(spark):
    plain, symbols, refrain, short = (100, 0, 0, 0, 5), (100, 50, 0, 0, 5), (100, 0, 3, 0, 5), (10, 0, 5, 0, 5)
    rows = [refrain] + [symbols] * 30 + [plain] * 269 + [short] * 50
    measured = spark.createDataFrame([("host", *m) for m in rows], "host string, n_words int, n_symbols int, n_dup_lines int, n_repeat_words int, n_lines int")
    kept = {(r["n_words"], r["n_symbols"], r["n_dup_lines"]) for r in quality_rules.judge_documents(measured, "host").where("kept").collect()}
    assert kept == {plain[:3], refrain[:3]}  # short texts fail outright and don't make repeated lines usual


def test_lines_stay_with_their_first_document(docs, empty, rows):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    result = line_dedup.drop_repeated_lines(docs)
    assert set(docs.columns) < set(result.columns) and result.count() == len(rows)
    kept = by_id(result.collect(), "text", "n_dropped")
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == doc_id]
        assert ((kept[doc_id][0] or ""), kept[doc_id][1]) == ("\n".join(left), len(lines) - len(left))
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_columns_of_any_name_are_carried(spark):
    # The token is made up for this test.
    names = ("spans", "line_bitmap", "host_key", "soft_failed", "any_failed", "whole", "row", "owner")
    docs = spark.createDataFrame([(1, "glpat-" + "z9" * 10, "s", *names), (2, "plain text", None, *names)], f"doc_id bigint, text string, source string, {', '.join(f'{n} string' for n in names)}")
    masked = secret_scan.mask_secrets(docs, None, "source")
    judged = quality_rules.judge_documents(quality_rules.measure_texts(docs), "source")
    for result in (masked, line_dedup.drop_repeated_lines(docs), judged):
        assert {tuple(r[n] for n in names) for r in result.collect()} == {names} and result.count() == 2
    assert masked.columns == docs.columns and {r["text"] for r in masked.collect()} == {"[secret]", "plain text"}


def test_lines_that_reach_over_tasks_stay_with_one_document(spark):
    lines = [f"common line number {i}" for i in range(5)]
    docs = spark.createDataFrame([(i, "\n".join(lines), "s", "x") for i in range(100)], SCHEMA)
    adaptive = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(adaptive)
    spark.conf.set(adaptive, "false")  # keeps the few rows in several tasks
    try:
        kept = by_id(line_dedup.drop_repeated_lines(docs).collect(), "text", "n_dropped")
    finally:
        spark.conf.set(adaptive, before)
    assert kept == {i: ("", 5) if i else ("\n".join(lines), 0) for i in range(100)}


def test_near_copies_share_a_component(docs, empty, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = words_of((text or "").translate(LOWER))
        sets[doc_id] = set(zip(words, words[1:])) or ({tuple(words)} if words else set())
    links = [(a, b) for a, one in sets.items() for b, other in sets.items() if one and 100 * len(one & other) >= 80 * len(one | other)]
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in links:
            component[a] = min(component[a], component[b])
    found = by_id(near_dedup.group_near_duplicates(docs, shingle_words=2).collect(), "n_shingles", "component_id", "kept")
    assert found == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert near_dedup.group_near_duplicates(empty).count() == 0


def test_near_copies_are_found_in_a_family_on_one_template(spark):
    # Made-up texts: all share 1000 words and stay just under four fifths alike,
    # but for three pairs that share three more words.
    template = " ".join(f"t{i}" for i in range(1001))
    texts = [[f"d{i}w{n}" for n in range(127)] for i in range(400)]
    pairs = [(50, 51), (150, 250), (300, 399)]
    for a, b in pairs:
        texts[b][-4:] = texts[a][-4:]
    docs = spark.createDataFrame([(i, f"{template} {' '.join(t)}", "s", "x") for i, t in enumerate(texts)], SCHEMA)
    found = by_id(near_dedup.group_near_duplicates(docs, shingle_words=2).collect(), "component_id")
    assert {i: c for i, (c,) in found.items() if c != i} == {b: a for a, b in pairs}


@pytest.mark.parametrize("task_links", [10, 1_000_000])
def test_links_join_however_many_tasks_they_take(spark, monkeypatch, task_links):
    monkeypatch.setattr(near_dedup, "TASK_LINKS", task_links)
    # A path, a star whose centre is its largest node, and a ring.
    links = [(i, i + 1) for i in range(40)] + [(200, i) for i in range(100, 130)] + [(300 + i, 300 + (i + 1) % 9) for i in range(9)]
    links = spark.createDataFrame([(b, a) if a % 3 else (a, b) for a, b in links], "a bigint, b bigint").repartition(6)
    found = {r["node"]: r["component"] for r in near_dedup.connect(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys([*range(100, 130), 200], 100), **dict.fromkeys(range(300, 309), 300)}
    assert near_dedup.connect(links.where("false")).count() == 0


def test_repeated_passages_go(docs, empty, rows):
    times = Counter()
    for _, text, *_ in rows:
        words = words_of(text)
        times.update(tuple(words[i : i + 35]) for i in range(len(words) - 34))
    found = by_id(passages.drop_repeated_passages(docs, window=35).collect(), "text", "n_words", "n_removed")
    for doc_id, text, *_ in rows:
        words = words_of(text)
        covered = {i + n for i in range(len(words) - 34) if times[tuple(words[i : i + 35])] > 1 for n in range(35)}
        left = " ".join(w for i, w in enumerate(words) if i not in covered)
        assert found[doc_id] == (left, len(words), len(covered))
    assert passages.drop_repeated_passages(empty).count() == 0


def test_counts_follow_edits(spark, docs, rows, vocabulary, library):
    pattern = r"e[a-e]+ |ñ|\n"
    counted = token_counts.count_tokens(token_counts.masking_edits(docs, pattern, "[cut]"), vocabulary)
    recounted = token_counts.recount_tokens(counted, vocabulary).collect()
    assert sorted(map(tuple, recounted)) == sorted(map(tuple, token_counts.count_masked(docs, pattern, "[cut]", vocabulary).collect()))
    after = by_id(recounted, "n_tokens", "n_tokens_after")
    for doc_id, text, *_ in rows:
        edited = re.sub(pattern, "[cut]", text or "")
        expected = tuple(len(library.encode(t, add_special_tokens=False).ids) for t in (text or "", edited))
        assert after[doc_id] == expected


def test_edits_at_any_place(vocabulary, library):
    encoder = bpe.load_bpe(bpe.read_definition(vocabulary))
    for text in ("", " ", "one two  three", " lead", "trail "):
        for start in range(len(text) + 1):
            for end in range(start, len(text) + 1):
                for put in ("", " ", "x", " new words "):
                    counts = [len(encoder.encode_word(w)) for w in words_of(text)]
                    tree = token_counts.build_tree(np.array(counts, np.int64))
                    token_counts.apply_edits(tree, text, [{"start": start, "end": end, "replacement": put}], encoder)
                    assert tree[1] == len(library.encode(text[:start] + put + text[end:], add_special_tokens=False).ids)


