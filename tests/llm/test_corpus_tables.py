"""Mixing, packing, token counts and the near-duplicate groups against plain-Python versions."""

import collections
import os
import re
import zlib

import numpy as np
import pytest
import tokenizers
import xxhash

from storeflow.llm import hamming, mixing, near_duplicates, packing, queries, token_counts
from storeflow.llm.tokenizer import encoding, read_ranks

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_targets_share_what_exceeds_the_limit():
    assert mixing.target_sizes([100, 100, 100], [5, 2, 1], 1.5, 2.0) == [200.0, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert mixing.target_sizes([10, 1000], [5, 1], 1.5, 2.0) == [20.0, 1495.0]
    assert mixing.target_sizes([], [], 1.5, 2.0) == []


def test_apportionment_gives_seats_to_the_highest_quotients():
    random = np.random.default_rng(1)
    for _ in range(200):
        claims = random.integers(0, 1000, random.integers(1, 9)).tolist()
        seats, limits = int(random.integers(0, 60)), random.integers(0, 40, len(claims)).tolist()
        held = [0] * len(claims)
        for _ in range(seats):
            free = [i for i in range(len(claims)) if held[i] < limits[i] and claims[i] > 0]
            if free:
                held[max(free, key=lambda i: (claims[i] / (2 * held[i] + 1), -i))] += 1
        assert mixing.apportion(claims, seats, limits) == held


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_mix_comes_near_its_targets(documents, name):
    rows = documents[name].collect()
    mix = mixing.plan_mix(documents[name], queries.mix_weights, shard_words=4000)
    found = mix.collect()
    assert sorted(map(str, found)) == sorted(map(str, mixing.plan_mix(documents[name], queries.mix_weights, shard_words=4000).collect()))
    size = collections.Counter((r.doc_id, r.source, len(WORDS.findall(r.text or ""))) for r in rows)
    assert size == collections.Counter((r.doc_id, r.source, r["size"]) for r in found)
    of_source, taken, target = collections.Counter(), collections.Counter(), {}
    for r in found:
        of_source[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r["size"]
    order = sorted(of_source, key=lambda s: (s is None, s))
    wanted = mixing.target_sizes([of_source[s] for s in order], queries.mix_weights(order), 1.5, 2.0)
    for source, words in zip(order, wanted):
        assert target[source] == pytest.approx(words)
        assert abs(taken[source] - words) <= 64 + 0.01 * words


def test_mixed_texts_hold_the_taken_words(documents):
    docs = documents["sf0.01"]
    plan = mixing.plan_mix(docs, queries.mix_weights)
    taken = {r.doc_id: r.taken for r in plan.collect()}
    mixed = mixing.mix(docs, queries.mix_weights)
    assert mixed.columns == docs.columns
    words = collections.Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(WORDS.findall(r.text))
        assert r.n_chars == len(r.text)
    assert words == {d: n for d, n in taken.items() if n}


def test_small_sources_reach_their_targets(spark):
    rows = [(i, "word " * 500, "b") for i in range(40)] + [(100, "ten words are all that this small source has got", "a"), (101, "one", "c")]
    found = mixing.plan_mix(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), queries.mix_weights).collect()
    assert {(r.source, r.target, r.taken) for r in found if r.source != "b"} == {("a", 20.0, 20), ("c", 2.0, 2)}


def test_mix_of_odd_rows(odd_rows, no_rows):
    found = mixing.plan_mix(odd_rows, queries.mix_weights).collect()
    assert len(found) == odd_rows.count()
    mixed = mixing.mix(odd_rows.filter("doc_id > 1"), queries.mix_weights)
    assert mixed.columns == odd_rows.columns and mixed.count() > 0
    assert mixing.plan_mix(no_rows, queries.mix_weights).count() == 0


def test_mix_takes_texts_with_null_and_repeated_ids(spark):
    texts = [(None, "no id " * 200), (None, "none here " * 150), (7, "one text " * 100), (7, "another text " * 120)]
    docs = spark.createDataFrame([(i, t, "a") for i, t in texts], "doc_id bigint, text string, source string")
    planned = collections.Counter()
    for r in mixing.plan_mix(docs, queries.mix_weights).collect():
        planned[r.doc_id, r["size"]] += r.taken
    taken = collections.Counter()
    for r in mixing.mix(docs, queries.mix_weights).collect():
        taken[r.doc_id, next(len(t.split()) for i, t in texts if set(r.text.split()) <= set(t.split()))] += len(r.text.split())
    assert taken == planned and len(taken) == 4 and min(taken.values()) > 0


def packed(docs, window=1024, **options):
    path = queries.ranks_path(queries.RANKS)
    return packing.pack(docs, path, window, **options).collect(), encoding(read_ranks(path))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_packed_pieces_hold_every_token_once(documents, name):
    pieces, _ = packed(documents[name])
    own = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = collections.Counter((r.doc_id, tuple(own.encode(r.text or "", add_special_tokens=False).ids) + (0,)) for r in documents[name].collect())
    once = {doc: ids for (doc, ids), n in texts.items() if n == 1}
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc, ids in once.items():
        if sum(d == doc for d, _ in texts) == 1:
            parts = sorted(by_doc[doc], key=lambda p: p.start)
            assert np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist() == list(ids)
            assert all(p.doc_tokens == len(ids) for p in parts)
    assert sum(p.length for p in pieces) == sum(len(ids) * n for (_, ids), n in texts.items())
    lengths = []
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        lengths.append(sum(p.length for p in parts))
    assert sum(n < 1024 for n in lengths) <= 1 and max(lengths) == 1024


def test_the_end_of_a_text_may_be_named_in_it(spark):
    text = "one<|endoftext|>two"
    pieces, _ = packed(spark.createDataFrame([(1, text)], "doc_id bigint, text string"))
    own = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert np.frombuffer(pieces[0].ids, "<u4").tolist() == [*own.encode(text, add_special_tokens=False).ids, 0] and 50256 in np.frombuffer(pieces[0].ids, "<u4")


def test_packing_odd_rows(odd_rows, no_rows):
    pieces, _ = packed(odd_rows, 16, open_windows=2, keep_ids=False)
    assert {p.doc_id for p in pieces} == {r.doc_id for r in odd_rows.collect()} and all(p.ids is None for p in pieces)
    assert packed(no_rows)[0] == []


def test_remainders_go_where_they_fit_best():
    packer = packing.Packer(10, 2)
    def add(doc, n):
        return [[(p.doc, len(p.ids)) for p in w] for w in packer.add(packing.Piece(doc, 0, np.zeros(n, "<u4"), n))]
    assert add("a", 4) == [] and add("b", 7) == [] and add("c", 3) == [[("b", 7), ("c", 3)]]
    assert add("d", 8) == [] and add("e", 5) == []
    # The fullest window, a and e, takes the head of what fits none.
    assert add("f", 3) == [[("a", 4), ("e", 5), ("f", 1)]]
    assert add("g", 25) == [[("g", 10)], [("g", 10)]]
    assert [[(p.doc, len(p.ids)) for p in w] for w in packer.open] == [[("d", 8)], [("f", 2), ("g", 5)]]


def test_token_ledger_counts_each_batch_once(spark, scratch):
    def totals():
        return {(r.source, r.lang): (r.documents, r.tokens) for r in token_counts.totals(spark, scratch + "/ledger").collect()}

    def commit(batch_id, *rows):
        token_counts.commit(spark.createDataFrame(rows, "text string, source string, lang string, sign int"), scratch + "/ledger", batch_id,
                            {"v1": queries.ranks_path(queries.RANKS)})

    encoder = encoding(read_ranks(queries.ranks_path(queries.RANKS)))
    one, two, new = (len(encoder.encode_ordinary(t)) for t in ("one", "two words", "a longer text now"))
    assert totals() == {}
    commit("1", ("one", "a", "en", 1), ("two words", "a", "en", 1), (None, None, None, 1))
    assert totals() == {("a", "en"): (2, one + two), (None, None): (1, 0)}
    commit("2", ("two words", "a", "en", -1), ("a longer text now", "a", "en", 1), (None, None, None, -1))
    commit("2", ("two words", "a", "en", -1), ("a longer text now", "a", "en", 1), (None, None, None, -1))
    assert totals() == {("a", "en"): (2, one + new)}


def simple_fingerprint(text, size=4):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_near_duplicate_groups_are_all_chains(documents, name):
    rows = documents[name].select("doc_id", "text").collect()
    prints = [simple_fingerprint(r.text) for r in rows]
    found = {r.doc_id: r for r in near_duplicates.group_near_duplicates(documents[name]).collect()}
    assert all(int.from_bytes(found[r.doc_id].fingerprint) == p for r, p in zip(rows, prints) if sum(r.doc_id == o.doc_id for o in rows) == 1)
    ids, values = np.array([r.doc_id for r in rows]), np.array(prints, np.uint64)
    least = ids.copy()
    while True:
        lower = np.array([least[np.bitwise_count(values ^ v) <= 4].min() for v in values])
        if (lower == least).all():
            break
        least = lower
    assert {d: found[d].component_id for d in ids.tolist()} == dict(zip(ids.tolist(), least.tolist()))
    assert len(set(least.tolist())) < len(set(ids.tolist()))


def test_links_connect_chains_in_large_keys(spark, monkeypatch):
    monkeypatch.setattr(hamming, "TILE", 8)
    random = np.random.default_rng(3)
    centres = random.integers(0, 2**63, 20, dtype=np.uint64)
    values = np.unique([c ^ np.uint64(sum(1 << int(b) for b in random.choice(64, random.integers(0, 6), False))) for c in centres for _ in range(30)])
    rows = spark.createDataFrame([(i, v.tobytes()) for i, v in enumerate(values)], "id bigint, fingerprint binary")

    def groups(pairs):
        label = list(range(len(values)))
        for a, b in pairs:
            label = [min(label[a], label[b]) if x in (label[a], label[b]) else x for x in label]
        return label

    near = [(a, b) for a in range(len(values)) for b in range(a) if np.bitwise_count(values[a] ^ values[b]) <= 4]
    links = [(r.a, r.b) for r in hamming.near_links(rows, 4, 6).collect()]
    assert set(map(frozenset, links)) <= set(map(frozenset, near))
    assert groups(links) == groups(near)


def test_near_duplicates_of_odd_rows(odd_rows, no_rows):
    found = near_duplicates.group_near_duplicates(odd_rows).collect()
    groups = {r.doc_id: r.component_id for r in found}
    assert len(found) == odd_rows.count()
    assert groups[2] == groups[3] == groups[4] == 2 and groups[1] == 1 and groups[None] is None
    assert near_duplicates.group_near_duplicates(no_rows).count() == 0
