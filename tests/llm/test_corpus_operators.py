"""Corpus operators against brute-force versions on small rows, odd ones included.

All texts, identifiers and URLs here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest

from roadlens.llm import (
    licences,
    mixing,
    packing,
    private_data,
    quality_rules,
    sharding,
    token_counts,
    tokens,
    url_filter,
    vector_search,
)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, row string, label int, bits int"
SOME = "the quick brown fox jumps over the lazy dog and runs to the far river bank with all of its friends"
ODD_TEXTS = [None, "", " \n\t ", SOME, SOME, SOME.upper(), "one", "a b c d", "x" * 50_000, "né à l’été ½ ² 漢字   ok",
             " two  spaces <|endoftext|> and\n\n lines ", "again and again and again and again and again and again and",
             SOME + " " + " ".join(f"w{i}" for i in range(3000))]


@pytest.fixture(scope="module")
def docs(spark):
    """Null, empty, repeated and very long texts, a null id, a repeated row, and columns with clashing names."""
    rows = [(i, t, "en", f"src{i % 3}", len(t or ""), "own", 1, 2) for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "a row without an id but with quite a few words of its own to look at", None, None, None, None, None, None),
             rows[3]]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_metrics_match_counting_by_hand(docs):
    for row in quality_rules.with_quality(docs).collect():
        words, metrics = split_words(row.text), row.quality.metrics
        places = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if places[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert (metrics.n_words, metrics.word_chars, metrics.n_repeat_words) == (
            len(words), sum(map(len, words)), len(covered))
        assert row.quality.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_stop_words_are_asked_only_of_languages_that_have_a_list(spark):
    text = " ".join(f"слово{i}" for i in range(80))
    df = spark.createDataFrame([(1, text, "ru"), (2, text, "en"), (3, text, "de-AT"), (4, text, None)],
                               "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in quality_rules.drop_low_quality(df).collect()) == [1, 4]


def shingle_set(text):
    words = split_words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_token_counts_equal_the_tokenizers(docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    expected = Counter((r.doc_id, len((r.text or "").encode()), len(whole.encode(r.text or "", add_special_tokens=False)))
                       for r in docs.collect())
    assert Counter(map(tuple, token_counts.count_tokens(docs, path).collect())) == expected
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_words_that_come_up_again_stay_known_when_the_dictionary_is_full(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    monkeypatch.setattr(tokens, "MAX_BYTES", 1000)
    encoder = tokens.WordEncoder(tokens.load_tokenizer_text(path))
    # Made up for the test, with special strings and letters that only combine in one case.
    odd = ["A<|endoftext|>b <|ENDOFTEXT|> It's", "H\u0331 T\u0308 \u0130x 12ab a\x1cb don't!", "Often, OFTEN often", "", "ÉTÉ, été"]
    for i in range(4):
        texts = [f"Often {' '.join(f'rare{chr(97 + i)}{chr(97 + k)}' for k in range(20))}", *odd]
        expected = [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
        assert [list(np.frombuffer(ids, "<u4")) for ids in encoder.ids(texts)] == expected
    encoder.ids(["something else"])
    assert b"Often" in encoder.known and not {b"rareaa", b"rareda"} & set(encoder.known)


def test_packed_sequences_hold_every_token_once_and_without_gaps(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs.where("doc_id is null or doc_id != 3"), path, capacity=256).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for key in {r.doc_id for r in rows}:
        pieces = sorted((r for r in rows if r.doc_id == key), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(r.tokens) for r in pieces), "<u4").tolist()
        assert ids == [*whole.encode(texts[key], add_special_tokens=False).ids, 0]
        assert [r.start for r in pieces] == [256 * i for i in range(len(pieces))]
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 256


def test_best_fit_closes_the_fullest_sequence_first():
    fit = packing.BestFit(10, open_limit=2)
    assert [fit.place(n) for n in (7, 6, 5)] == [(0, 0), (1, 0), (2, 0)]
    assert fit.place(3) == (1, 6)  # sequence 0 was the fullest and is closed


def test_identifiers_are_those_of_the_plain_patterns(spark):
    texts = ["write to a.b@mail.example.com, or c@x", "from 10.0.0.255 and 10.0.0.256 and 1.2.3.4.5.6.7.8",
             "card 4111 1111 1111 1111 and 4111111111111112", "call +1 (555) 010-9999 or +12", "a@b.com_x@c.com", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(texts[r.doc_id][s.start:s.end], s.kind) for s in r.spans]
             for r in private_data.find_private_data(df).collect()}
    assert found == {0: [("a.b@mail.example.com", 0)], 1: [("10.0.0.255", 1), ("1.2.3.4", 1), ("5.6.7.8", 1)],
                     2: [("4111 1111 1111 1111", 2)], 3: [("+1 (555) 010-9999", 3)],
                     4: [("a@b.com", 0), ("_x@c.com", 0)], 5: []}


def test_identifiers_are_counted_by_kind(spark, tmp_path):
    # Addresses and numbers made up for the test.
    texts = ["ask a@b.com or c@d.com at 10.0.0.1", "4111 1111 1111 1111 is the card, +1 555 010 9999 the phone", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    counts = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone)
              for r in private_data.private_data_report(spark, str(tmp_path)).collect()}
    assert counts == {0: (2, 1, 0, 0), 1: (0, 0, 1, 1), 2: (0, 0, 0, 0)}


def test_contexts_reveal_identifiers_of_unknown_form(spark):
    texts = [f"please call +1 555 010 {i:04} today about it" for i in range(30)]
    texts += ["please call QX-778812-Z today about it", "the part AB-123456 is on the shelf"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in private_data.redacted(df).collect()}
    assert clean[0] == "please call <phone> today about it"
    assert clean[30] == "please call <other> today about it"
    assert clean[31] == texts[31]


def test_contexts_are_learnt_from_texts_without_digits_too(spark):
    texts = [f"write to {a}{b}@firm.example today" for a in "abcde" for b in "fgh"] + ["write to QX-778812-Z today"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in private_data.redacted(df).collect()}
    assert clean[0] == "write to <email> today"
    assert clean[15] == "write to <other> today"


def test_redaction_keeps_rows_and_columns(docs):
    assert private_data.redacted(docs).columns == docs.columns
    assert private_data.redacted(docs).count() == docs.count()


def test_budget_surplus_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("d1", "en", "a", 10), ("d1", "en", "b", 1000), ("d2", "en", "c", 1000)],
                                   "domain string, lang string, source string, tokens long")
    budgets = {r.source: r.budget for r in mixing.leaf_budgets(leaves, mixing.Mixture(share=0.5, max_epochs=1)).collect()}
    assert budgets == {"a": 10, "b": 492, "c": 502} or budgets == {"a": 10, "b": 493, "c": 503}


def test_each_source_gives_its_budget_to_within_a_document(spark):
    rows = [(i, "w " * (1 + i % 7), "en", "big" if i % 4 else "small") for i in range(800)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    given = Counter()
    for r in mixing.with_uses(df, mixing.Mixture(max_epochs=3)).collect():
        given[r.source] += r.mix.uses * len(r.text.split())
    total = sum(len(t.split()) for _, t, _, _ in rows)
    assert all(0 <= given[s] - total / 2 <= 7 for s in ("big", "small"))


def test_mixing_takes_odd_rows_and_empty_tables(docs, no_docs):
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mixed(no_docs).count() == 0


def test_shards_fit_their_limit_and_only_heavy_ones_split(spark, no_docs):
    df = spark.createDataFrame([(i % 900, "x" * (i % 50)) for i in range(1000)], "doc_id long, text string")
    rows = sharding.assign_shards(df, limit=500).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.n_bytes
    assert len(rows) == 1000 and max(sizes.values()) <= 500
    assert all(sizes[r.shard] == r.shard_bytes for r in rows)
    for shard in sizes:
        assert sum(n for s, n in sizes.items() if s.startswith(shard[:-1])) > 500
    assert sharding.assign_shards(no_docs).count() == 0


def test_licence_lines_match_by_bigram_dice(spark):
    texts = ["a line\nReleased under the MIT licence, see below", "Released under the MIT License.", "nothing here", None,
             "intro\n\nLICENSED UNDER THE APACHE LICENSE, VERSION 2.0"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [[(n.line, n.licence) for n in r.n] for r in df.select(licences.licence_notices(df.text).alias("n")).collect()]
    assert found == [[], [(0, "MIT")], [], [], [(2, "Apache-2.0")]]


def test_licence_notices_are_found_within_lines_and_across_them(spark):
    grant = next(notice for name, notice in licences.TEMPLATES if name == "MIT" and len(notice) > 200)
    wrapped = textwrap.fill(grant, 80)
    texts = ["This project is released under the MIT License.", f"Copyright A. Body\n\n{wrapped}\n\nThe end of it.",
             "\n".join(wrapped.split("\n")[:-1]), "Released under the MIT\nLicense. Licensed under CC BY 4.0. More text",
             "Released under the MIT\nand more text"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [[(n.line, n.licence) for n in r.n] for r in df.select(licences.licence_notices(df.text).alias("n")).collect()]
    assert found == [[(0, "MIT")], [(2, "MIT")], [(0, "MIT")], [(0, "MIT"), (1, "CC-BY-4.0")], [(0, "MIT")]]


def test_related_licences_are_told_apart(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License " \
          "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = {
        gnu.format("program", "General", "2"): "GPL-2.0", gnu.format("program", "General", "3"): "GPL-3.0",
        gnu.format("library", "Lesser General", "2.1"): "LGPL-2.1", gnu.format("library", "Lesser General", "3"): "LGPL-3.0",
        gnu.format("program", "Affero General", "3"): "AGPL-3.0",
        "Licensed under the GNU General Public License, version 2": "GPL-2.0",
    }
    for code, name in licences.CREATIVE_COMMONS:
        texts[f"Our text. This work is licensed under a Creative Commons {name} 4.0 International License."] = f"CC-{code}-4.0"
        texts[f"Licensed under CC {code} 4.0. See there."] = f"CC-{code}-4.0"
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r.text: [n.licence for n in r.n] for r in df.select("text", licences.licence_notices(df.text).alias("n")).collect()}
    assert found == {text: [name] for text, name in texts.items()}


def test_neighbours_reach_nine_tenths_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [1.0, 2.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.nearest_neighbours(df, df.where("vec_id % 50 = 0")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for r in found:
        scores = unit @ unit[r.query_id]
        scores[r.query_id] = -2
        hits += r.vec_id in np.argsort(-scores)[:5]
        assert math.isclose(r.score, scores[r.vec_id], abs_tol=1e-12)
    assert len(found) == 5 * 30 and hits >= 0.9 * len(found)


def test_copies_of_a_vector_give_their_smallest_ids_and_leave_room_for_others(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(900, 16))
    vectors[::3] = vectors[0]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    beside = spark.createDataFrame([(5000, (vectors[0] + 0.01).tolist())], df.schema)
    found = vector_search.nearest_neighbours(df, df.where("vec_id in (0, 6, 897)").union(beside)).collect()
    ids = {q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in (0, 6, 897, 5000)}
    assert ids == {0: [3, 6, 9, 12, 15], 6: [0, 3, 9, 12, 15], 897: [0, 3, 6, 9, 12], 5000: [0, 3, 6, 9, 12]}


def test_url_models_read_queries_and_urls_without_a_host(spark):
    urls = [f"http://h{i}.com/fr/a?topic=news{i}" for i in range(60)] + [f"http://h{i}.com/de/a?topic=casino{i}" for i in range(60)]
    urls += ["http://h1.net/a?topic=news7", "http://h1.net/a?topic=casino7", "/a?topic=news8", "/a?topic=casino8", "", None]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(df).collect()}
    assert [got[i] for i in range(120, 126)] == ["allow", "block", "allow", "block", "block", "block"]


def test_url_verdicts_over_an_empty_table(spark):
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_url_rules_win_by_length_and_the_model_learns_the_rest(spark):
    urls = ["https://a.example.org/es/1", "http://A.Example.ORG/en/2?q", "http://x.com/de/1#t", "http://notcom/fr/", None, "no url"]
    urls += [f"http://h{i}.com/fr/good{i}" for i in range(60)] + [f"http://h{i}.com/de/evil{i}" for i in range(60)]
    urls += ["http://h1.net/good7", "http://h1.net/evil7"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(df).collect()}
    assert len(got) == len(urls)
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[1] == ("a.example.org", "/en/2", "org/", "allow")
    assert got[2] == ("x.com", "/de/1", "com/de/", "block")
    assert got[3][2] is None and got[4] == ("", "", None, "block")
    assert got[5][:3] == ("", "", None)  # the models judge it, like every text without a rule
    assert (got[len(urls) - 2][3], got[len(urls) - 1][3]) == ("allow", "block")


def test_checksum_is_that_of_the_ids(spark, tables_root):
    rows = packing.packed_documents(spark, str(tables_root / "sf0.001")).where("length = 1").limit(1).collect()
    assert all(r.ids_crc32 == zlib.crc32(b"\0\0\0\0") for r in rows)
